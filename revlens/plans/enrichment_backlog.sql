-- Low-rated stored reviews whose enrichment is missing or unusable, with the first problem.
WITH p AS (
  SELECT review_id, app_id,
         CASE WHEN content_english IS NULL THEN 0
              WHEN content_english = '[EN: Cannot be translated]' THEN 1
              WHEN NOT regexp_full_match(content_english, '\[EN: [^\[\]]+\]\n?') THEN 2
              WHEN topic IS NULL THEN 3
              WHEN topic NOT IN ('Advertisement', 'Watching Experience', 'Package', 'Technical',
                                 'Network', 'Others') THEN 4 END AS p
  FROM review_history WHERE score <= 3
)
SELECT review_id, min(app_id) AS app_id,
       ['missing_translation', 'fallback_translation', 'invalid_translation', 'missing_topic',
        'unknown_topic'][min(p) + 1] AS reason
FROM p GROUP BY review_id HAVING min(p) IS NOT NULL
