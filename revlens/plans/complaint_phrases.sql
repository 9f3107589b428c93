-- The 100 two-word phrases that most low-rated reviews of an app and topic have.
WITH texts AS (
  SELECT app_id, topic, review_id, regexp_extract_all(lower(content_original), '[\p{L}\p{M}\p{Nd}]+') AS words
  FROM review_history
  WHERE score <= 3 AND topic IN ('Advertisement', 'Watching Experience', 'Package', 'Technical', 'Network', 'Others')
), phrases AS (
  SELECT app_id, topic, review_id, unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS phrase
  FROM texts
), counted AS (
  SELECT app_id, topic, phrase, count(DISTINCT review_id) AS reviews FROM phrases GROUP BY ALL
)
SELECT app_id, topic, CAST(row_number() OVER (PARTITION BY app_id, topic ORDER BY reviews DESC, phrase) AS INT) AS rank,
       phrase, reviews
FROM counted QUALIFY rank <= 100
