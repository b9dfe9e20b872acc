WITH windows AS (
    SELECT
        district, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(back) AS window_start,
        count(*) AS readings, avg(a) AS avg_pm2_5, max(a) AS max_pm2_5
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM live)
    WHERE feed = 'pm' AND district IS NOT NULL
    GROUP BY ALL
)
SELECT windows.*, level AS air_quality_level
FROM windows JOIN levels ON round(avg_pm2_5, 6) > above AND round(avg_pm2_5, 6) <= up_to
