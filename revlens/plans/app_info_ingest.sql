-- Latest store-page snapshot per app, without comments.
SELECT app_id, fetched_at, title, developer, genre, installs, min_installs, score, ratings,
       reviews, histogram, version
FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC) AS rn FROM app_info)
WHERE rn = 1
