SELECT message_id, topic, sensor_id FROM logged WHERE is_object
