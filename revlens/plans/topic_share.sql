-- Share of each known topic among an app's topic-labelled rows, six rows per app.
WITH t(topic) AS (
  VALUES ('Advertisement'), ('Watching Experience'), ('Package'), ('Technical'), ('Network'), ('Others')
),
apps AS (SELECT app_id, count(*) FILTER (WHERE topic IN (SELECT topic FROM t)) AS total
         FROM review_history GROUP BY app_id),
c AS (SELECT app_id, topic, count(*) AS n FROM review_history GROUP BY ALL)
SELECT apps.app_id, t.topic, coalesce(c.n, 0) AS reviews,
       CASE WHEN apps.total > 0
            THEN round_even(CAST(coalesce(c.n, 0) AS DOUBLE) / apps.total * 100 * 100, 0) / 100 END AS share
FROM apps CROSS JOIN t LEFT JOIN c ON c.app_id = apps.app_id AND c.topic = t.topic
