-- Default ranges ending 2024-04-30: 30 days, 12 weeks, 6 months (clamped).
WITH p(period, start_date) AS (
  VALUES ('day', DATE '2024-03-31'), ('week', DATE '2024-02-06'), ('month', DATE '2023-10-30')
)
SELECT p.period, p.start_date, h.review_id, h.reviewed_at
FROM review_history h JOIN p
  ON h.reviewed_at >= CAST(p.start_date AS TIMESTAMP)
 AND h.reviewed_at <= TIMESTAMP '2024-05-01 23:59:59'
