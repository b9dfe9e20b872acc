SELECT message_id, text AS payload_text
FROM logged
WHERE feed = 'weather' AND is_object AND reason IS DISTINCT FROM 'missing_field'
