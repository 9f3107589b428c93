-- Latest app metadata as one row per (app, attribute), values as strings.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC) AS rn
                 FROM app_info) WHERE rn = 1
)
SELECT app_id, title AS title_header, a.attribute, a.value
FROM l, LATERAL (VALUES ('title', title), ('developer', developer), ('genre', genre),
                        ('installs', installs), ('min_installs', CAST(min_installs AS VARCHAR)),
                        ('score', CAST(score AS VARCHAR)), ('ratings', CAST(ratings AS VARCHAR)),
                        ('reviews', CAST(reviews AS VARCHAR)), ('version', version)) a(attribute, value)
