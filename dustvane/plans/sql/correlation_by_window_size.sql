WITH sizes AS (SELECT unnest([10, 60, 600, 3600, 86400]) AS window_seconds),
windows AS (
    SELECT
        window_seconds,
        avg(a) FILTER (feed = 'weather') AS temperature, avg(a) FILTER (feed = 'pm') AS pm2_5,
        if(pm2_5 IS NULL, NULL, temperature) AS t, if(temperature IS NULL, NULL, pm2_5) AS p
    FROM measured, sizes
    GROUP BY window_seconds, floor(epoch(event_time) / window_seconds)
)
SELECT
    window_seconds, count(temperature) AS weather_windows, count(pm2_5) AS pm_windows,
    count(t) AS aligned_windows,
    CASE WHEN max(t) - min(t) >= 1e-9
        AND max(p) - min(p) >= 1e-9
        THEN corr(t, p)
    END AS correlation
FROM sizes LEFT JOIN windows USING (window_seconds)
GROUP BY window_seconds
