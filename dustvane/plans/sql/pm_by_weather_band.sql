SELECT
    (floor(round(temperature, 6) / 5) * 5)::BIGINT AS temperature_from,
    (floor(round(humidity, 6) / 10) * 10)::BIGINT AS humidity_from,
    count(*) AS site_hours, count(DISTINCT site_id) AS site_count,
    avg(pm2_5) AS avg_pm2_5, median(pm2_5) AS median_pm2_5,
    avg((round(pm2_5, 6) > 35.4)::INTEGER) AS share_above
FROM site_hours
GROUP BY ALL
