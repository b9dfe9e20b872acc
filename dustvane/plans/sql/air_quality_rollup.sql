SELECT
    CASE
        WHEN place IS NULL AND day IS NULL THEN 'total'
        WHEN place IS NULL THEN 'day'
        WHEN day IS NULL THEN 'district'
        ELSE 'district_day'
    END AS grain,
    coalesce(place, 'all') AS district, coalesce(day, 'all') AS period,
    count(*) AS readings, count(DISTINCT sensor_id) AS sensor_count, avg(a) AS avg_pm2_5,
    count(*) FILTER (a <= 12) AS good_count,
    count(*) FILTER (a > 12 AND a <= 35.4) AS moderate_count,
    count(*) FILTER (a > 35.4 AND a <= 55.4) AS unhealthy_sensitive_count,
    count(*) FILTER (a > 55.4) AS unhealthy_count
FROM (SELECT *, coalesce(district, 'unknown') AS place, reading_date::VARCHAR AS day FROM measured)
WHERE feed = 'pm'
GROUP BY CUBE (place, day)
HAVING readings > 0
