WITH polluted AS (
    SELECT
        *,
        hour_start - to_hours(row_number() OVER (PARTITION BY site_id ORDER BY hour_start)) AS run
    FROM hourly_pm
    WHERE round(pm2_5, 6) > 35.4
)
SELECT
    site_id, min(hour_start) AS episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end,
    count(*) AS episode_hours, avg(pm2_5) AS avg_pm2_5, max(pm2_5) AS peak_pm2_5
FROM polluted
GROUP BY site_id, run
HAVING episode_hours >= 3
