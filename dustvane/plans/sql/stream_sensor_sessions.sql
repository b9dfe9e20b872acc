WITH paused AS (
    SELECT *, event_time > lag(event_time) OVER timeline + INTERVAL 90 MINUTE AS opens
    FROM live
    WHERE feed = 'weather'
    WINDOW timeline AS (PARTITION BY sensor_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY event_time) AS session
    FROM paused
)
SELECT
    sensor_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS readings, avg(a) AS avg_temperature
FROM numbered
GROUP BY sensor_id, session
