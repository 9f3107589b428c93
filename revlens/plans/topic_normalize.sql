-- Stored topic replies mapped to the first known topic they contain.
SELECT review_id, topic AS raw_topic,
       CASE WHEN contains(topic, 'Advertisement') THEN 'Advertisement'
            WHEN contains(topic, 'Watching Experience') THEN 'Watching Experience'
            WHEN contains(topic, 'Package') THEN 'Package'
            WHEN contains(topic, 'Technical') THEN 'Technical'
            WHEN contains(topic, 'Network') THEN 'Network'
            WHEN contains(topic, 'Others') THEN 'Others'
            ELSE topic END AS topic
FROM review_history
WHERE topic IS NOT NULL
