SELECT
    strftime(time_bucket(INTERVAL 10 SECOND, event_time), '%Y-%m-%dT%H:%M:%SZ') AS window_start,
    printf('%.3f', sum(a::DECIMAL(38, 9))::DOUBLE / count(*))::DOUBLE AS avg_pm2_5,
    printf('%.3f', sum(b::DECIMAL(38, 9))::DOUBLE / count(*))::DOUBLE AS avg_pm10,
    count(*) AS pm_record_count,
    count(*) FILTER (a <= 12) AS good_count,
    count(*) FILTER (a > 12 AND a <= 35.4) AS moderate_count,
    count(*) FILTER (a > 35.4 AND a <= 55.4) AS unhealthy_sensitive_count,
    count(*) FILTER (a > 55.4) AS unhealthy_count
FROM measured
WHERE feed = 'pm'
GROUP BY ALL
