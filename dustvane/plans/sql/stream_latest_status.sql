SELECT
    sensor_id, event_time, a AS pm2_5, b AS pm10, level AS air_quality_level,
    event_time < max(event_time) OVER () - INTERVAL 3 HOUR AS stale
FROM live JOIN levels ON a > above AND a <= up_to
WHERE feed = 'pm'
QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY event_time DESC, received_at DESC, a DESC, b DESC
) = 1
