SELECT
    message_id, sensor_id, timestamp_text, event_time, window_start,
    a AS temperature, b AS humidity,
    printf('%.3f', a + 0.05::DOUBLE * b)::DOUBLE AS temperature_humidity_index
FROM accepted
WHERE feed = 'weather'
