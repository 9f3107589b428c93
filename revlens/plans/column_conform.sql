-- Legacy documents in the twelve review columns, values not decoded.
SELECT reviewId AS review_id, userName AS user_name, userImage AS user_image,
       content AS content_original, CAST(NULL AS VARCHAR) AS content_english, score,
       thumbsUpCount AS thumbs_up_count, reviewCreatedVersion AS app_version,
       "at" AS reviewed_at, replyContent AS reply_content, repliedAt AS replied_at,
       CAST(NULL AS VARCHAR) AS topic
FROM review_backfill
