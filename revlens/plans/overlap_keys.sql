-- Distinct (id, name) pairs of the batch also stored in the history.
SELECT DISTINCT b.reviewId AS review_id, b.userName AS user_name
FROM review_feed b JOIN review_history h
  ON h.review_id = b.reviewId AND h.user_name IS NOT DISTINCT FROM b.userName
WHERE b.fetched_at >= TIMESTAMP '2024-05-01 00:00:00'
