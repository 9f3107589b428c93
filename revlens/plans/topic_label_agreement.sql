-- Agreement of stored model topics with the human label, per label.
WITH t(topic) AS (
  VALUES ('Advertisement'), ('Watching Experience'), ('Package'), ('Technical'), ('Network'), ('Others')
),
canon AS (
  SELECT l.review_id, t.topic AS label, l.labeled_at
  FROM topic_labels l JOIN t ON lower(trim(l.topic, chr(9) || chr(10) || chr(11) || chr(12) || chr(13)
       || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760)
       || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
       || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
       || chr(8287) || chr(12288))) = lower(t.topic)
),
votes AS (SELECT review_id, label, count(*) AS n, max(labeled_at) AS latest FROM canon GROUP BY ALL),
best AS (
  SELECT review_id, label FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY n DESC, latest DESC, label DESC) AS rk
    FROM votes) WHERE rk = 1
),
stored AS (
  SELECT DISTINCT review_id, topic FROM review_history WHERE topic IN (SELECT topic FROM t)
),
per AS (
  SELECT b.review_id, b.label, bool_or(s.topic = b.label) AS agrees
  FROM best b JOIN stored s USING (review_id) GROUP BY b.review_id, b.label
)
SELECT label AS topic, count(*) AS reviews, count(*) FILTER (WHERE agrees) AS agreeing,
       CAST(count(*) FILTER (WHERE agrees) AS DOUBLE) / count(*) * 100 AS agreement_pct
FROM per GROUP BY label
