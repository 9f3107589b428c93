-- Current state per review: latest fetched values over the last stored row.
WITH h AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id
                                     ORDER BY reviewed_at DESC, content_english IS NOT NULL DESC,
                                              topic IS NOT NULL DESC, user_name DESC NULLS LAST) AS rn
                 FROM review_history) WHERE rn = 1
),
f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reviewId ORDER BY fetched_at DESC) AS rn
                 FROM review_feed) WHERE rn = 1
)
SELECT coalesce(f.reviewId, h.review_id) AS review_id,
       CASE WHEN f.reviewId IS NOT NULL THEN f.userName ELSE h.user_name END AS user_name,
       CASE WHEN f.reviewId IS NOT NULL THEN f.userImage ELSE h.user_image END AS user_image,
       CASE WHEN f.reviewId IS NOT NULL THEN f.content ELSE h.content_original END AS content_original,
       h.content_english,
       CASE WHEN f.reviewId IS NOT NULL THEN f.score ELSE h.score END AS score,
       CASE WHEN f.reviewId IS NOT NULL THEN f.thumbsUpCount ELSE h.thumbs_up_count END AS thumbs_up_count,
       CASE WHEN f.reviewId IS NOT NULL THEN f.reviewCreatedVersion ELSE h.app_version END AS app_version,
       CASE WHEN f.reviewId IS NOT NULL THEN f."at" ELSE h.reviewed_at END AS reviewed_at,
       CASE WHEN f.reviewId IS NOT NULL THEN f.replyContent ELSE h.reply_content END AS reply_content,
       CASE WHEN f.reviewId IS NOT NULL THEN f.repliedAt ELSE h.replied_at END AS replied_at,
       h.topic,
       CASE WHEN f.reviewId IS NOT NULL THEN f.app_id ELSE h.app_id END AS app_id,
       f.fetched_at AS last_fetched_at
FROM h FULL OUTER JOIN f ON h.review_id = f.reviewId
