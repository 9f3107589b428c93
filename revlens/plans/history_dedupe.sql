-- Each review id once: earliest reviewed_at, then smallest user_name (nulls last).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id
                               ORDER BY reviewed_at ASC, user_name ASC NULLS LAST) AS rn
  FROM review_history
) WHERE rn = 1
