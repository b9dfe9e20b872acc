SELECT topic, encode(msg_key) AS msg_key, encode(text) AS msg_value FROM published
