SELECT
    hour_start::DATE AS reading_date,
    (row_number() OVER (
        PARTITION BY hour_start::DATE ORDER BY round(avg(pm2_5), 6) DESC, site_id
    ))::INTEGER AS place,
    site_id, district, count(*) AS hours_covered, avg(pm2_5) AS day_pm2_5
FROM hourly_pm LEFT JOIN sites USING (site_id)
GROUP BY hour_start::DATE, site_id, district
HAVING hours_covered >= 12
QUALIFY place <= 10
