-- Reviews revised after the first reply, against their last fetch from before it.
WITH replies AS (
  SELECT reviewId, min(repliedAt) AS reply FROM review_feed WHERE repliedAt IS NOT NULL GROUP BY reviewId
),
a AS (
  SELECT DISTINCT ON (reviewId) reviewId, app_id, "at", score, reply FROM review_feed JOIN replies USING (reviewId)
  ORDER BY reviewId, fetched_at DESC
),
b AS (
  SELECT DISTINCT ON (reviewId) reviewId, score FROM review_feed JOIN replies USING (reviewId)
  WHERE "at" <= reply ORDER BY reviewId, fetched_at DESC
)
SELECT app_id, count(*) AS replied, count(b.reviewId) FILTER ("at" > reply) AS revised,
       count(*) FILTER ("at" > reply AND a.score > b.score) AS raised,
       count(*) FILTER ("at" > reply AND a.score < b.score) AS lowered,
       avg(b.score) FILTER ("at" > reply AND a.score IS NOT NULL) AS mean_before,
       avg(a.score) FILTER ("at" > reply AND b.score IS NOT NULL) AS mean_after
FROM a LEFT JOIN b USING (reviewId)
GROUP BY app_id
