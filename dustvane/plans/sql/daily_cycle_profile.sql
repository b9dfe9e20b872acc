SELECT
    coalesce(land_use, 'unknown') AS land_use, hour(hour_start)::INTEGER AS hour_of_day,
    count(*) AS site_hours,
    avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
    avg(pm2_5) AS avg_pm2_5, avg(pm10) AS avg_pm10, stddev_samp(pm2_5) AS stddev_pm2_5
FROM site_hours LEFT JOIN sites USING (site_id)
GROUP BY ALL
