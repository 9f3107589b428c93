-- Versions of each review across deliveries with their validity intervals.
WITH f AS (SELECT DISTINCT ON (reviewId, fetched_at) reviewId, fetched_at, content, score, "at" FROM review_feed),
l AS (
  SELECT *, row_number() OVER w AS rn, lag(content) OVER w AS pc, lag(score) OVER w AS ps, lag("at") OVER w AS pa
  FROM f WINDOW w AS (PARTITION BY reviewId ORDER BY fetched_at)
),
s AS (
  SELECT * FROM l
  WHERE rn = 1 OR pc IS DISTINCT FROM content OR ps IS DISTINCT FROM score OR pa IS DISTINCT FROM "at"
)
SELECT reviewId AS review_id,
       CAST(row_number() OVER (PARTITION BY reviewId ORDER BY fetched_at) AS INTEGER) AS version,
       fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY reviewId ORDER BY fetched_at) AS valid_to,
       content, score, "at" AS reviewed_at
FROM s
