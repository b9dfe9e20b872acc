SELECT topic, msg_key, msg_value FROM logged WHERE feed IS NOT NULL
