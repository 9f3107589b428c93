-- Whole-row de-duplication of the stored history.
SELECT DISTINCT * FROM review_history
