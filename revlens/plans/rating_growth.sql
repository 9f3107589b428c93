-- Percentage change of count and mean from each gap-filled bucket to the next.
WITH trend AS (
WITH b AS (
  SELECT h.app_id, p.period, h.score, h.content_original,
         CASE p.period WHEN 'day' THEN CAST(h.reviewed_at AS DATE)
                       WHEN 'week' THEN CAST(date_trunc('week', h.reviewed_at) AS DATE) + 6
                       ELSE last_day(CAST(h.reviewed_at AS DATE)) END AS bucket
  FROM review_history h, (VALUES ('day'), ('week'), ('month')) p(period)
),
agg AS (
  SELECT app_id, period, bucket, avg(score) AS mean, count(content_original) AS cnt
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
SELECT s.app_id, s.period, s.bucket, CAST(coalesce(a.mean, 0) AS DOUBLE) AS mean,
       CAST(coalesce(a.cnt, 0) AS BIGINT) AS count
FROM spine s LEFT JOIN agg a USING (app_id, period, bucket)
),
l AS (
  SELECT *, lag(mean) OVER w AS prev_mean, lag(count) OVER w AS prev_count
  FROM trend WINDOW w AS (PARTITION BY app_id, period ORDER BY bucket)
)
SELECT app_id, period, bucket, mean, count,
       CASE WHEN prev_mean IS NULL THEN 0.0 WHEN prev_mean = 0 AND mean = 0 THEN 0.0 WHEN prev_mean = 0 THEN CAST('Infinity' AS DOUBLE) ELSE (CAST(mean AS DOUBLE) / CAST(prev_mean AS DOUBLE) - 1) * 100 END AS mean_growth,
       CASE WHEN prev_count IS NULL THEN 0.0 WHEN prev_count = 0 AND count = 0 THEN 0.0 WHEN prev_count = 0 THEN CAST('Infinity' AS DOUBLE) ELSE (CAST(count AS DOUBLE) / CAST(prev_count AS DOUBLE) - 1) * 100 END AS count_growth
FROM l
