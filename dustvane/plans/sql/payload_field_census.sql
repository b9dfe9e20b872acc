SELECT
    topic, key AS field_name, member.type AS json_type, count(*) AS messages,
    min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
    count(*) / max(topic_objects) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY topic) AS topic_objects FROM logged WHERE is_object)
JOIN members USING (text)
GROUP BY ALL
