-- Per app and month: volume, mean score, sentiments and enrichment coverage.
SELECT app_id, CAST(date_trunc('month', reviewed_at) AS DATE) AS review_month,
       count(*) AS reviews, avg(score) AS mean_score,
       count(*) FILTER (WHERE score > 3) AS positive,
       count(*) FILTER (WHERE score = 3) AS neutral,
       count(*) FILTER (WHERE score IS NULL OR score < 3) AS negative,
       count(*) FILTER (WHERE score <= 3) AS low_rated,
       count(*) FILTER (WHERE topic IN ('Advertisement', 'Watching Experience', 'Package',
                                        'Technical', 'Network', 'Others')) AS with_topic,
       count(DISTINCT review_id) AS distinct_reviews
FROM review_history GROUP BY ALL
