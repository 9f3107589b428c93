-- Freshness per app: last fetch plus 7 hours, with its display label.
SELECT app_id AS dataset, max(fetched_at) + INTERVAL 7 HOUR AS refreshed_at,
       strftime(max(fetched_at) + INTERVAL 7 HOUR, '%A, %B %d %Y at %H:%M:%S') AS label
FROM review_feed GROUP BY app_id
