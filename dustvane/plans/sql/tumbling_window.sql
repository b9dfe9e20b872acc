SELECT message_id, event_time, window_start FROM accepted
