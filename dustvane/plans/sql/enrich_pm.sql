SELECT
    message_id, sensor_id, timestamp_text, event_time, window_start,
    a AS pm2_5, b AS pm10, level AS air_quality_level
FROM accepted JOIN levels ON a > above AND a <= up_to
WHERE feed = 'pm'
