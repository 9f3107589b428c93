-- Unstored batch rows that the name rule drops.
WITH batch AS (SELECT * FROM review_feed WHERE fetched_at >= TIMESTAMP '2024-05-01 00:00:00'),
overlap AS (
  SELECT DISTINCT b.reviewId AS id, b.userName AS name
  FROM batch b JOIN review_history h
    ON h.review_id = b.reviewId AND h.user_name IS NOT DISTINCT FROM b.userName
)
SELECT reviewId, userName, app_id, fetched_at FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM review_history h WHERE h.review_id = b.reviewId)
  AND (EXISTS (SELECT 1 FROM overlap o WHERE o.id = b.reviewId)
       OR EXISTS (SELECT 1 FROM overlap o WHERE o.name IS NOT DISTINCT FROM b.userName))
