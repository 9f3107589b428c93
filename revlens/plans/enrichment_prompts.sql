-- The prompts of low-rated stored reviews whose translation or topic must be asked for again.
WITH low AS (
  SELECT review_id, content_original,
         content_english IS NULL OR content_english = '[EN: Cannot be translated]'
           OR NOT regexp_full_match(content_english, '\[EN: [^\[\]]+\]\n?') AS no_translation,
         topic IS NULL OR topic NOT IN ('Advertisement', 'Watching Experience', 'Package', 'Technical', 'Network',
                                        'Others') AS no_topic
  FROM review_history WHERE score <= 3
)
SELECT review_id, 'translate' AS task,
       'You translate app-store feedback. Source language: Indonesian. Target language: English.' || chr(10)
       || 'Feedback: "' || coalesce(min(content_original), 'empty') || '"' || chr(10)
       || 'Output one line, [EN: translation]. If the feedback has no meaning to carry over, output '
       || '[EN: Cannot be translated].' AS prompt
FROM low WHERE no_translation GROUP BY review_id
UNION ALL
SELECT review_id, 'topic',
       'What is the main complaint of this streaming-app user?' || chr(10)
       || 'Feedback: "' || coalesce(min(content_original), 'empty') || '"' || chr(10)
       || 'Labels: Advertisement; Watching Experience; Package; Technical; Network; Others.' || chr(10)
       || 'Output one line with a single label, [Topic: assigned topic].'
FROM low WHERE no_topic GROUP BY review_id
