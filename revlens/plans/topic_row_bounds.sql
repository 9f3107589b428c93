-- Largest of the first four topic counts per app, and that size capped at 100.
WITH c AS (
  SELECT app_id,
         greatest(count(*) FILTER (WHERE topic = 'Advertisement'),
                  count(*) FILTER (WHERE topic = 'Watching Experience'),
                  count(*) FILTER (WHERE topic = 'Package'),
                  count(*) FILTER (WHERE topic = 'Technical')) AS largest
  FROM review_history GROUP BY app_id
)
SELECT app_id, largest, least(largest, 100) AS default_rows FROM c
