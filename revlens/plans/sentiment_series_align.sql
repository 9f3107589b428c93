-- Three sentiment series, each gap-filled over its own span, aligned on their buckets.
WITH b AS (
  SELECT h.app_id, p.period,
         CASE WHEN h.score > 3 THEN 'Positive' WHEN h.score = 3 THEN 'Neutral' ELSE 'Negative' END AS s,
         CASE p.period WHEN 'day' THEN CAST(h.reviewed_at AS DATE)
                       WHEN 'week' THEN CAST(date_trunc('week', h.reviewed_at) AS DATE) + 6
                       ELSE last_day(CAST(h.reviewed_at AS DATE)) END AS bucket
  FROM review_history h, (VALUES ('day'), ('week'), ('month')) p(period)
),
agg AS (SELECT app_id, period, s, bucket, count(*) AS n FROM b GROUP BY app_id, period, s, bucket),
bounds AS (SELECT app_id, period, s, min(bucket) AS lo, max(bucket) AS hi FROM agg GROUP BY app_id, period, s),
spine AS (
  SELECT DISTINCT app_id, period,
         CASE WHEN period = 'month' THEN last_day(CAST(g AS DATE)) ELSE CAST(g AS DATE) END AS bucket
  FROM bounds, LATERAL generate_series(
         CASE WHEN period = 'month' THEN CAST(date_trunc('month', lo) AS DATE) ELSE lo END,
         CASE WHEN period = 'month' THEN CAST(date_trunc('month', hi) AS DATE) ELSE hi END,
         CASE period WHEN 'day' THEN INTERVAL 1 DAY WHEN 'week' THEN INTERVAL 7 DAY
                     ELSE INTERVAL 1 MONTH END) t(g)
)
SELECT sp.app_id, sp.period, sp.bucket,
       CAST(coalesce(sum(a.n) FILTER (WHERE a.s = 'Positive'), 0) AS BIGINT) AS positive,
       CAST(coalesce(sum(a.n) FILTER (WHERE a.s = 'Neutral'), 0) AS BIGINT) AS neutral,
       CAST(coalesce(sum(a.n) FILTER (WHERE a.s = 'Negative'), 0) AS BIGINT) AS negative
FROM spine sp LEFT JOIN agg a USING (app_id, period, bucket)
GROUP BY sp.app_id, sp.period, sp.bucket
