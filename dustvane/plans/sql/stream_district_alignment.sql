WITH windows AS (
    SELECT
        feed, district, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
        count(*) AS n, avg(a) AS a, avg(b) AS b
    FROM live
    GROUP BY ALL
)
SELECT
    district, window_start, w.n AS weather_count, p.n AS pm_count,
    w.a AS avg_temperature, w.b AS avg_humidity, p.a AS avg_pm2_5, p.b AS avg_pm10
FROM windows w JOIN windows p USING (district, window_start)
WHERE w.feed = 'weather' AND p.feed = 'pm'
