SELECT message_id, timestamp_text, event_time FROM logged WHERE timestamp_text IS NOT NULL
