SELECT message_id, feed FROM logged WHERE feed IS NOT NULL
