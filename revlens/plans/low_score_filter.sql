-- Negative and neutral reviews sent to enrichment.
SELECT * FROM review_history WHERE score IS NOT NULL AND score <= 3
