-- Per app and day: low-rated reviews against the mean and deviation of the 30 days before.
WITH review AS (
  SELECT arg_min({'app_id': app_id, 'day': CAST("at" AS DATE), 'low': coalesce(score <= 3, false)}, fetched_at) AS r
  FROM review_feed GROUP BY reviewId
), daily AS (
  SELECT r.app_id AS app_id, r.day AS day, count(*) FILTER (r.low) AS low FROM review GROUP BY ALL
), calendar AS (
  SELECT app_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily GROUP BY app_id
), filled AS (
  SELECT app_id, day, coalesce(low, 0) AS low FROM calendar LEFT JOIN daily USING (app_id, day)
), compared AS (
  SELECT app_id, day, low AS low_reviews, avg(low) OVER w AS usual_mean, stddev_pop(low) OVER w AS usual_stddev,
         count(*) OVER w AS n, 30 * low - sum(low) OVER w AS above,
         30 * sum(low * low) OVER w - (sum(low) OVER w) ** 2 AS spread
  FROM filled WINDOW w AS (PARTITION BY app_id ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
-- More than three deviations above the mean, in whole numbers: 1 is not above 0.1 + 3 * 0.3.
SELECT app_id, day, low_reviews, usual_mean, usual_stddev, above > 0 AND above ** 2 > 9 * spread AS is_spike
FROM compared WHERE n = 30
