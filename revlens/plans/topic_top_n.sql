-- Newest 100 rows of each known topic per app.
WITH r AS (
  SELECT app_id, topic, review_id, reviewed_at, content_original AS content, score,
         row_number() OVER (PARTITION BY app_id, topic ORDER BY reviewed_at DESC, review_id ASC) AS rank
  FROM review_history
  WHERE topic IN ('Advertisement', 'Watching Experience', 'Package', 'Technical', 'Network', 'Others')
)
SELECT app_id, topic, CAST(rank AS INTEGER) AS rank, review_id, reviewed_at, content, score
FROM r WHERE rank <= 100
