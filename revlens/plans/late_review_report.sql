-- Per app: delay in days from review time to first fetch.
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reviewId ORDER BY fetched_at) AS rn
                 FROM review_feed) WHERE rn = 1
),
d AS (SELECT app_id, date_diff('day', CAST("at" AS DATE), CAST(fetched_at AS DATE)) AS delay FROM first)
SELECT app_id, count(*) AS reviews, count(*) FILTER (WHERE delay > 2) AS late_reviews,
       CAST(max(delay) AS INTEGER) AS max_delay_days, avg(delay) AS mean_delay_days
FROM d GROUP BY app_id
