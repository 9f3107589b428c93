-- Batch rows whose id was never stored.
SELECT * FROM review_feed b
WHERE b.fetched_at >= TIMESTAMP '2024-05-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM review_history h WHERE h.review_id = b.reviewId)
  AND NOT EXISTS (SELECT 1 FROM review_backfill k WHERE k.reviewId = b.reviewId)
