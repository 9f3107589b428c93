-- Newest 5,000 distinct reviews per app and locale, each from its latest fetch.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reviewId ORDER BY fetched_at DESC) AS rn
                 FROM review_feed) WHERE rn = 1
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, lang, country ORDER BY "at" DESC, reviewId ASC) AS rank
  FROM latest
)
SELECT app_id, lang, country, reviewId AS review_id, userName AS user_name, content, score,
       "at" AS reviewed_at, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 5000
