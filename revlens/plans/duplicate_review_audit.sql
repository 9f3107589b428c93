-- Review ids stored more than once, with how their rows differ.
WITH d AS (SELECT DISTINCT * FROM review_history),
per AS (
  SELECT review_id, count(*) AS distinct_rows,
         count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END) AS names
  FROM d GROUP BY review_id
),
n AS (SELECT review_id, count(*) AS rows FROM review_history GROUP BY review_id HAVING count(*) > 1)
SELECT n.review_id, n.rows, per.distinct_rows, CAST(per.names AS BIGINT) AS names,
       CASE WHEN per.distinct_rows = 1 THEN 'repeat' WHEN per.names > 1 THEN 'renamed' ELSE 'changed' END AS kind
FROM n JOIN per USING (review_id)
