-- Stored translations not in the [EN: text] form.
SELECT review_id, content_english
FROM review_history
WHERE content_english IS NOT NULL
  AND NOT regexp_full_match(content_english, '\[EN: [^\[\]]+\]\n?')
