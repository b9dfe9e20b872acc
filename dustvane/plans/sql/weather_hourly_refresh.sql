SELECT
    sensor_id, hour_start, count(*) AS readings,
    avg(a) AS avg_temperature, min(a) AS min_temperature, max(a) AS max_temperature,
    avg(b) AS avg_humidity, max(received_at)::DATE AS last_load
FROM identified
WHERE feed = 'weather'
GROUP BY ALL
