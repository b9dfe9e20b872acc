WITH ranked AS (
    SELECT
        site_id, hour_start, measure,
        rank() OVER (PARTITION BY measure ORDER BY round(value, 6))
            + (count(*) OVER (PARTITION BY measure, round(value, 6)) - 1) / 2 AS place
    FROM site_hour_values
),
pairs AS (
    SELECT x.measure AS weather_measure, y.measure AS pm_measure, x.place AS w, y.place AS p
    FROM ranked x JOIN ranked y USING (site_id, hour_start)
)
SELECT
    weather_measure, pm_measure, count(w) AS site_hours,
    CASE WHEN max(w) - min(w) >= 1e-9
        AND max(p) - min(p) >= 1e-9
        THEN corr(w, p)
    END AS spearman
FROM (
    VALUES
        ('temperature', 'pm2_5'), ('temperature', 'pm10'),
        ('humidity', 'pm2_5'), ('humidity', 'pm10')
) AS wanted (weather_measure, pm_measure)
LEFT JOIN pairs USING (weather_measure, pm_measure)
GROUP BY ALL
