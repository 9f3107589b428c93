-- Scorecard per app for 2024-01-01 to 2024-03-31 (plus the following day).
WITH latest AS (
  SELECT app_id, installs FROM (
    SELECT app_id, installs, row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC) AS rn
    FROM app_info) WHERE rn = 1
),
r AS (
  SELECT app_id, avg(score) AS m, count(*) AS n FROM review_history
  WHERE reviewed_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-04-01 23:59:59'
  GROUP BY app_id
)
SELECT l.app_id, round_even(r.m * 100, 0) / 100 AS average_rating,
       CAST(coalesce(r.n, 0) AS BIGINT) AS total_reviews, replace(l.installs, '.', ',') AS installs
FROM latest l LEFT JOIN r USING (app_id)
