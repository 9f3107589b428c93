-- Mean of non-null scores per app, rounded half to even to two decimals.
SELECT app_id, round_even(avg(score) * 100, 0) / 100 AS average_rating, count(score) AS scored
FROM review_history GROUP BY app_id
