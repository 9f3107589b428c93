-- Every stored column as a string, 'empty' for nulls.
SELECT coalesce(review_id, 'empty') AS review_id,
       coalesce(user_name, 'empty') AS user_name,
       coalesce(user_image, 'empty') AS user_image,
       coalesce(content_original, 'empty') AS content_original,
       coalesce(content_english, 'empty') AS content_english,
       coalesce(CAST(score AS VARCHAR), 'empty') AS score,
       coalesce(CAST(thumbs_up_count AS VARCHAR), 'empty') AS thumbs_up_count,
       coalesce(app_version, 'empty') AS app_version,
       coalesce(strftime(reviewed_at, '%Y-%m-%d %H:%M:%S'), 'empty') AS reviewed_at,
       coalesce(reply_content, 'empty') AS reply_content,
       coalesce(strftime(replied_at, '%Y-%m-%d %H:%M:%S'), 'empty') AS replied_at,
       coalesce(topic, 'empty') AS topic,
       coalesce(app_id, 'empty') AS app_id
FROM review_history
