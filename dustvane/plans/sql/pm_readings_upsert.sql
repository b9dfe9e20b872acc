SELECT
    sensor_id, event_time, a AS pm2_5, b AS pm10, received_at,
    min(received_at) OVER (PARTITION BY sensor_id, event_time) AS first_received_at
FROM identified
WHERE feed = 'pm'
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, event_time ORDER BY received_at DESC, a DESC, b DESC
) = 1
