-- Percentage change of each sentiment count from bucket to bucket.
WITH trend AS (
WITH b AS (
  SELECT h.app_id, p.period,
         CASE WHEN h.score > 3 THEN 'Positive' WHEN h.score = 3 THEN 'Neutral' ELSE 'Negative' END AS s,
         CASE p.period WHEN 'day' THEN CAST(h.reviewed_at AS DATE)
                       WHEN 'week' THEN CAST(date_trunc('week', h.reviewed_at) AS DATE) + 6
                       ELSE last_day(CAST(h.reviewed_at AS DATE)) END AS bucket
  FROM review_history h, (VALUES ('day'), ('week'), ('month')) p(period)
),
agg AS (
  SELECT app_id, period, bucket,
         count(*) FILTER (WHERE s = 'Positive') AS positive,
         count(*) FILTER (WHERE s = 'Neutral') AS neutral,
         count(*) FILTER (WHERE s = 'Negative') AS negative
  FROM b GROUP BY app_id, period, bucket
),
bounds AS (SELECT app_id, period, min(bucket) AS lo, max(bucket) AS hi FROM agg GROUP BY app_id, period),
spine AS (
  SELECT app_id, period,
         CASE WHEN period = 'month' THEN last_day(CAST(g AS DATE)) ELSE CAST(g AS DATE) END AS bucket
  FROM bounds, LATERAL generate_series(
         CASE WHEN period = 'month' THEN CAST(date_trunc('month', lo) AS DATE) ELSE lo END,
         CASE WHEN period = 'month' THEN CAST(date_trunc('month', hi) AS DATE) ELSE hi END,
         CASE period WHEN 'day' THEN INTERVAL 1 DAY WHEN 'week' THEN INTERVAL 7 DAY
                     ELSE INTERVAL 1 MONTH END) t(g)
)
SELECT s.app_id, s.period, s.bucket,
       CAST(coalesce(a.positive, 0) AS BIGINT) AS positive,
       CAST(coalesce(a.neutral, 0) AS BIGINT) AS neutral,
       CAST(coalesce(a.negative, 0) AS BIGINT) AS negative
FROM spine s LEFT JOIN agg a USING (app_id, period, bucket)
),
l AS (
  SELECT *, lag(positive) OVER w AS pp, lag(neutral) OVER w AS pn, lag(negative) OVER w AS pg
  FROM trend WINDOW w AS (PARTITION BY app_id, period ORDER BY bucket)
)
SELECT app_id, period, bucket, positive, neutral, negative,
       CASE WHEN pp IS NULL THEN 0.0 WHEN pp = 0 AND positive = 0 THEN 0.0 WHEN pp = 0 THEN CAST('Infinity' AS DOUBLE) ELSE (CAST(positive AS DOUBLE) / CAST(pp AS DOUBLE) - 1) * 100 END AS positive_growth,
       CASE WHEN pn IS NULL THEN 0.0 WHEN pn = 0 AND neutral = 0 THEN 0.0 WHEN pn = 0 THEN CAST('Infinity' AS DOUBLE) ELSE (CAST(neutral AS DOUBLE) / CAST(pn AS DOUBLE) - 1) * 100 END AS neutral_growth,
       CASE WHEN pg IS NULL THEN 0.0 WHEN pg = 0 AND negative = 0 THEN 0.0 WHEN pg = 0 THEN CAST('Infinity' AS DOUBLE) ELSE (CAST(negative AS DOUBLE) / CAST(pg AS DOUBLE) - 1) * 100 END AS negative_growth
FROM l
