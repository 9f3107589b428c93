-- Legacy documents in the typed, month-partitioned history shape.
SELECT nullif(reviewId, 'empty') AS review_id, nullif(userName, 'empty') AS user_name,
       nullif(userImage, 'empty') AS user_image, nullif(content, 'empty') AS content_original,
       CAST(NULL AS VARCHAR) AS content_english, CAST(score AS INTEGER) AS score,
       CAST(thumbsUpCount AS INTEGER) AS thumbs_up_count,
       nullif(reviewCreatedVersion, 'empty') AS app_version, "at" AS reviewed_at,
       nullif(replyContent, 'empty') AS reply_content,
       strptime(nullif(repliedAt, 'empty'), '%Y-%m-%d %H:%M:%S') AS replied_at,
       CAST(NULL AS VARCHAR) AS topic,
       CAST(date_trunc('month', "at") AS DATE) AS review_month
FROM review_backfill
