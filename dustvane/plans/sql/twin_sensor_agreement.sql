WITH hours AS (
    SELECT sensor_id, site_id, hour_start, avg(a) AS value
    FROM measured
    WHERE feed = 'pm'
    GROUP BY ALL
)
SELECT
    x.sensor_id AS sensor_a, y.sensor_id AS sensor_b, site_id, count(*) AS shared_hours,
    avg(x.value) AS avg_a, avg(y.value) AS avg_b,
    avg(abs(x.value - y.value)) AS mean_abs_difference,
    CASE WHEN max(x.value) - min(x.value) >= 1e-9
        AND max(y.value) - min(y.value) >= 1e-9
        THEN corr(x.value, y.value)
    END AS correlation
FROM hours x JOIN hours y USING (site_id, hour_start)
WHERE x.sensor_id < y.sensor_id
GROUP BY ALL
