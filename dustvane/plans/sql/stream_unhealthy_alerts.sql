WITH series AS (
    SELECT
        sensor_id, event_time, max(a) AS pm2_5,
        min(if(max(a) <= 35.4, event_time, NULL)) OVER (
            PARTITION BY sensor_id ORDER BY event_time DESC
        ) AS cleared_at
    FROM live
    WHERE feed = 'pm'
    GROUP BY sensor_id, event_time
),
alerted AS (
    SELECT *
    FROM series
    WHERE pm2_5 > 35.4
    QUALIFY max(pm2_5) OVER (PARTITION BY sensor_id, cleared_at ORDER BY event_time) > 55.4
)
SELECT
    sensor_id, min(event_time) AS raised_at, cleared_at, count(*) AS points, max(pm2_5) AS peak_pm2_5
FROM alerted
GROUP BY ALL
