SELECT
    coalesce(r.sensor_id, s.sensor_id) AS sensor_id, sensor_kind,
    count(*) FILTER (feed = 'weather') AS weather_rows, count(*) FILTER (feed = 'pm') AS pm_rows,
    max(received_at) AS last_received_at,
    CASE
        WHEN count(s.sensor_id) = 0 THEN 'unregistered'
        WHEN count(feed) = 0 THEN 'silent'
        WHEN count(sites.site_id) = 0 THEN 'unplaced'
        ELSE 'active'
    END AS status
FROM (FROM stored WHERE sensor_id IS NOT NULL) r
FULL JOIN sensors s ON r.sensor_id = s.sensor_id
LEFT JOIN sites ON s.site_id = sites.site_id
GROUP BY ALL
