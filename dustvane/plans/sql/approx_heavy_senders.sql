SELECT
    decode(msg_key) AS sender, count(*) AS estimated_messages,
    (sum(count(*)) OVER ())::BIGINT AS keyed_messages
FROM sensor_messages
WHERE msg_key IS NOT NULL
GROUP BY msg_key
QUALIFY estimated_messages > 0.001 * keyed_messages
