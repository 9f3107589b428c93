-- Topic per review from the first successful topic call, normalised.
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
),
tp AS (
  SELECT review_id, min(call_no) AS no FROM eff
  WHERE task = 'topic' AND phase = 'first' AND call_no BETWEEN 1 AND 5 AND outcome = 'ok'
  GROUP BY review_id
),
tc AS (
  SELECT ids.review_id, ids.first_requested_at,
         CASE WHEN tp.no IS NULL THEN '[Topic: Others]' ELSE e.reply END AS raw_reply,
         CAST(coalesce(tp.no, 5) AS INTEGER) AS attempts,
         CASE WHEN tp.no IS NULL THEN 'fallback' ELSE 'ok' END AS status
  FROM ids LEFT JOIN tp USING (review_id)
  LEFT JOIN eff e ON e.review_id = ids.review_id AND e.task = 'topic' AND e.phase = 'first' AND e.call_no = tp.no
),
tn AS (
  SELECT *, CASE WHEN contains(raw_reply, 'Advertisement') THEN 'Advertisement'
                 WHEN contains(raw_reply, 'Watching Experience') THEN 'Watching Experience'
                 WHEN contains(raw_reply, 'Package') THEN 'Package'
                 WHEN contains(raw_reply, 'Technical') THEN 'Technical'
                 WHEN contains(raw_reply, 'Network') THEN 'Network'
                 WHEN contains(raw_reply, 'Others') THEN 'Others'
                 ELSE raw_reply END AS topic
  FROM tc
)
SELECT review_id, raw_reply, topic, attempts, status FROM tn
