-- Developer replies per app and review month: the latest reply, counted from the review's time at its first fetch.
WITH review AS (
  SELECT reviewId, arg_min("at", fetched_at) AS "at",
         arg_max({'app_id': app_id, 'repliedAt': repliedAt}, fetched_at) AS r
  FROM review_feed GROUP BY reviewId
)
SELECT r.app_id AS app_id, CAST(date_trunc('month', "at") AS DATE) AS month, count(*) AS reviews,
       count(r.repliedAt) AS replied, CAST(count(r.repliedAt) AS DOUBLE) / count(*) * 100 AS reply_rate,
       quantile_disc((epoch(r.repliedAt) - epoch("at")) / 3600.0, 0.5) AS median_reply_hours,
       quantile_disc((epoch(r.repliedAt) - epoch("at")) / 3600.0, 0.9) AS p90_reply_hours
FROM review GROUP BY ALL
