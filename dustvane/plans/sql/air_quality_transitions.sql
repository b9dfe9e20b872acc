WITH rated AS (
    SELECT site_id, hour_start, level
    FROM hourly_pm JOIN levels ON round(pm2_5, 6) > above AND round(pm2_5, 6) <= up_to
)
SELECT
    district, x.level AS from_level, y.level AS to_level, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY district, x.level) AS share
FROM rated x JOIN rated y USING (site_id) JOIN sites USING (site_id)
WHERE y.hour_start = x.hour_start + INTERVAL 1 HOUR AND district IS NOT NULL
GROUP BY district, x.level, y.level
