-- All stored rows numbered newest first.
SELECT row_number() OVER (ORDER BY reviewed_at DESC, review_id ASC) AS rank,
       review_id, reviewed_at, app_id, score
FROM review_history
