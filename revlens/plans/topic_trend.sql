-- Reviews per known topic and bucket with each topic's share of the bucket, gap-filled.
WITH t(topic) AS (
  VALUES ('Advertisement'), ('Watching Experience'), ('Package'), ('Technical'), ('Network'), ('Others')
),
b AS (
  SELECT h.app_id, p.period, h.topic,
         CASE p.period WHEN 'day' THEN CAST(h.reviewed_at AS DATE)
                       WHEN 'week' THEN CAST(date_trunc('week', h.reviewed_at) AS DATE) + 6
                       ELSE last_day(CAST(h.reviewed_at AS DATE)) END AS bucket
  FROM review_history h, (VALUES ('day'), ('week'), ('month')) p(period)
  WHERE h.topic IN (SELECT topic FROM t)
),
agg AS (SELECT app_id, period, bucket, topic, count(*) AS n FROM b GROUP BY ALL),
bounds AS (SELECT app_id, period, min(bucket) AS lo, max(bucket) AS hi FROM agg GROUP BY app_id, period),
spine AS (
  SELECT app_id, period,
         CASE WHEN period = 'month' THEN last_day(CAST(g AS DATE)) ELSE CAST(g AS DATE) END AS bucket
  FROM bounds, LATERAL generate_series(
         CASE WHEN period = 'month' THEN CAST(date_trunc('month', lo) AS DATE) ELSE lo END,
         CASE WHEN period = 'month' THEN CAST(date_trunc('month', hi) AS DATE) ELSE hi END,
         CASE period WHEN 'day' THEN INTERVAL 1 DAY WHEN 'week' THEN INTERVAL 7 DAY
                     ELSE INTERVAL 1 MONTH END) g(g)
),
totals AS (SELECT app_id, period, bucket, sum(n) AS total FROM agg GROUP BY ALL)
SELECT s.app_id, s.period, s.bucket, t.topic, CAST(coalesce(a.n, 0) AS BIGINT) AS reviews,
       CASE WHEN coalesce(tt.total, 0) > 0 THEN CAST(coalesce(a.n, 0) AS DOUBLE) / tt.total * 100 END AS share
FROM spine s CROSS JOIN t
LEFT JOIN agg a ON a.app_id = s.app_id AND a.period = s.period AND a.bucket = s.bucket AND a.topic = t.topic
LEFT JOIN totals tt ON tt.app_id = s.app_id AND tt.period = s.period AND tt.bucket = s.bucket
