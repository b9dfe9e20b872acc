SELECT message_id, text AS payload_text
FROM logged
WHERE feed = 'pm' AND is_object AND reason IS DISTINCT FROM 'missing_field'
