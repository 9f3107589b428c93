-- Daily-stored and legacy rows as one typed collection.
SELECT review_id, user_name, user_image, content_original, content_english, score,
       thumbs_up_count, app_version, reviewed_at, reply_content, replied_at, topic, app_id,
       'history' AS source
FROM review_history
UNION ALL
SELECT nullif(reviewId, 'empty'), nullif(userName, 'empty'), nullif(userImage, 'empty'),
       nullif(content, 'empty'), CAST(NULL AS VARCHAR), CAST(score AS INTEGER),
       CAST(thumbsUpCount AS INTEGER), nullif(reviewCreatedVersion, 'empty'), "at",
       nullif(replyContent, 'empty'), strptime(nullif(repliedAt, 'empty'), '%Y-%m-%d %H:%M:%S'),
       CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), 'backfill'
FROM review_backfill
