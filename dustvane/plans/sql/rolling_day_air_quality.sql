WITH means AS (
    SELECT
        site_id, hour_start, pm2_5 AS hourly_pm2_5, count(*) OVER past AS frame_hours,
        if(count(*) OVER past >= 18, avg(pm2_5) OVER past, NULL) AS day_pm2_5
    FROM hourly_pm
    WINDOW past AS (PARTITION BY site_id ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
)
SELECT means.*, level AS air_quality_level
FROM means LEFT JOIN levels ON round(day_pm2_5, 6) > above AND round(day_pm2_5, 6) <= up_to
