-- Per delivery: rows, reviews, new and re-fetched reviews, late new reviews.
WITH known AS (SELECT review_id AS id FROM review_history UNION SELECT reviewId FROM review_backfill),
first AS (SELECT reviewId, min(fetched_at) AS first_fetch FROM review_feed GROUP BY reviewId),
per AS (
  SELECT app_id, lang, country, fetched_at, reviewId, count(*) AS n, min("at") AS at_
  FROM review_feed GROUP BY ALL
),
flag AS (
  SELECT per.*, (f.first_fetch = per.fetched_at
                 AND NOT EXISTS (SELECT 1 FROM known k WHERE k.id = per.reviewId)) AS is_new
  FROM per JOIN first f USING (reviewId)
)
SELECT app_id, lang, country, fetched_at, CAST(sum(n) AS BIGINT) AS rows, count(*) AS reviews,
       count(*) FILTER (WHERE is_new) AS new_reviews,
       count(*) - count(*) FILTER (WHERE is_new) AS refetched,
       count(*) FILTER (WHERE is_new AND epoch(fetched_at) - epoch(at_) > 172800) AS late_reviews
FROM flag GROUP BY app_id, lang, country, fetched_at
