SELECT message_id, topic, batch_id, reason, octet_length(msg_value) AS payload_bytes
FROM logged
WHERE reason IS NOT NULL
