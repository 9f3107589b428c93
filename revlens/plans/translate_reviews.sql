-- First translation pass per review from the recorded model calls.
WITH eff AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id, task, phase, call_no
                                              ORDER BY requested_at DESC, call_id DESC) AS rn
                 FROM model_calls) WHERE rn = 1
),
ids AS (SELECT review_id, min(requested_at) AS first_requested_at FROM model_calls GROUP BY review_id),
tf AS (
  SELECT review_id, min(call_no) AS no FROM eff
  WHERE task = 'translate' AND phase = 'first' AND call_no BETWEEN 1 AND 5 AND outcome = 'ok'
  GROUP BY review_id
),
fp AS (
  SELECT ids.review_id, ids.first_requested_at, tf.no, e.reply
  FROM ids LEFT JOIN tf USING (review_id)
  LEFT JOIN eff e ON e.review_id = ids.review_id AND e.task = 'translate' AND e.phase = 'first'
                 AND e.call_no = tf.no
)
SELECT review_id, CASE WHEN no IS NULL THEN '[EN: Cannot be translated]' ELSE reply END AS first_reply,
       CAST(coalesce(no, 5) AS INTEGER) AS attempts,
       CASE WHEN no IS NULL THEN 'fallback' ELSE 'ok' END AS status
FROM fp
