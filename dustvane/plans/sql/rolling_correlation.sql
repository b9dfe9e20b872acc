SELECT
    site_id, hour_start, count(*) OVER past AS frame_hours,
    CASE WHEN count(*) OVER past >= 12
        AND max(temperature) OVER past - min(temperature) OVER past >= 1e-9
        AND max(pm2_5) OVER past - min(pm2_5) OVER past >= 1e-9
        THEN corr(temperature, pm2_5) OVER past
    END AS correlation
FROM site_hours
WINDOW past AS (PARTITION BY site_id ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
