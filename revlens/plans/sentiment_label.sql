-- Sentiment of each stored review from its star score.
SELECT review_id, score,
       CASE WHEN score > 3 THEN 'Positive' WHEN score = 3 THEN 'Neutral' ELSE 'Negative' END AS sentiment
FROM review_history
