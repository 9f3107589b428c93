-- Stored rows per app with a thousands-separated label.
SELECT app_id, count(*) AS total_reviews, format('{:,}', count(*)) AS label
FROM review_history GROUP BY app_id
