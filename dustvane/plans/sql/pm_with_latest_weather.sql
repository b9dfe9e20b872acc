WITH offers AS (
    SELECT site_id, event_time, a AS temperature, b AS humidity
    FROM measured
    WHERE feed = 'weather'
    QUALIFY row_number() OVER (
        PARTITION BY site_id, event_time ORDER BY received_at DESC, a DESC, b DESC
    ) = 1
)
SELECT
    sensor_id, p.site_id, p.event_time, a AS pm2_5, b AS pm10,
    if(w.event_time >= p.event_time - INTERVAL 1 HOUR, w.event_time, NULL) AS weather_time,
    if(weather_time IS NULL, NULL, temperature) AS temperature,
    if(weather_time IS NULL, NULL, humidity) AS humidity
FROM (FROM measured WHERE feed = 'pm' AND site_id IS NOT NULL) p
ASOF LEFT JOIN offers w ON p.site_id = w.site_id AND p.event_time >= w.event_time
