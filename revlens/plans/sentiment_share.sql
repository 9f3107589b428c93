-- Count and percentage of each sentiment per app, zeros included.
WITH s(sentiment) AS (VALUES ('Positive'), ('Neutral'), ('Negative')),
r AS (
  SELECT app_id,
         CASE WHEN score > 3 THEN 'Positive' WHEN score = 3 THEN 'Neutral' ELSE 'Negative' END AS sentiment
  FROM review_history
),
tot AS (SELECT app_id, count(*) AS total FROM r GROUP BY app_id),
c AS (SELECT app_id, sentiment, count(*) AS n FROM r GROUP BY ALL)
SELECT tot.app_id, s.sentiment, coalesce(c.n, 0) AS reviews,
       CAST(coalesce(c.n, 0) AS DOUBLE) / tot.total * 100 AS pct
FROM tot CROSS JOIN s LEFT JOIN c ON c.app_id = tot.app_id AND c.sentiment = s.sentiment
