-- Stored reviews from 2024-01-01 00:00:00 through 2024-01-31 23:59:59 plus one day.
SELECT * FROM review_history
WHERE reviewed_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-02-01 23:59:59'
