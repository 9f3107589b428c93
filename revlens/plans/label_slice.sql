-- Rows labelled exactly 'Network'.
SELECT * FROM review_history WHERE topic = 'Network'
