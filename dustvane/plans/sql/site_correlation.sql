WITH residuals AS (
    SELECT *, temperature - avg(temperature) OVER cycle AS t, pm2_5 - avg(pm2_5) OVER cycle AS p
    FROM site_hours
    WINDOW cycle AS (PARTITION BY site_id, hour(hour_start))
)
SELECT
    site_id, count(*) AS site_hours,
    CASE WHEN max(temperature) - min(temperature) >= 1e-9
        AND max(pm2_5) - min(pm2_5) >= 1e-9
        THEN corr(temperature, pm2_5)
    END AS correlation,
    CASE WHEN max(t) - min(t) >= 1e-9
        AND max(p) - min(p) >= 1e-9
        THEN corr(t, p)
    END AS adjusted_correlation
FROM residuals
GROUP BY site_id
