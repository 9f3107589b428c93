-- Ratings of each app release, and the change from the release before.
WITH review AS (
  SELECT arg_max({'app_id': app_id, 'version': reviewCreatedVersion, 'score': score}, fetched_at) AS r
  FROM review_feed GROUP BY reviewId
), release AS (
  SELECT r.app_id AS app_id, r.version AS app_version, count(*) AS reviews, avg(r.score) AS mean_score,
         avg(CASE WHEN r.score <= 3 THEN 1.0 WHEN r.score > 3 THEN 0.0 END) AS low_share
  FROM review WHERE regexp_full_match(r.version, '(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*)){2}') GROUP BY ALL
)
SELECT *, lag(app_version) OVER w AS previous_version, mean_score - lag(mean_score) OVER w AS score_change,
       low_share - lag(low_share) OVER w AS low_share_change
FROM release
WINDOW w AS (PARTITION BY app_id ORDER BY [CAST(x AS HUGEINT) FOR x IN string_split(app_version, '.')])
