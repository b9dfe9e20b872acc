SELECT
    site_id, hour_start,
    coalesce(weather_count, 0) AS weather_count, coalesce(pm_count, 0) AS pm_count,
    temperature AS avg_temperature, humidity AS avg_humidity, pm2_5 AS avg_pm2_5, pm10 AS avg_pm10,
    CASE
        WHEN pm10 IS NULL THEN 'weather_only' WHEN humidity IS NULL THEN 'pm_only' ELSE 'both'
    END AS coverage
FROM hourly_weather FULL JOIN hourly_pm USING (site_id, hour_start)
