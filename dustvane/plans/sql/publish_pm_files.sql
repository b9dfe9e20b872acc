SELECT topic, msg_key, text AS msg_value FROM published WHERE feed = 'pm'
