SELECT message_id, text AS payload_text FROM message_texts
