-- Every stored review, with the declared columns in stored order.
SELECT review_id, user_name, user_image, content_original, content_english, score,
       thumbs_up_count, app_version, reviewed_at, reply_content, replied_at, topic,
       app_id, review_month
FROM review_history
