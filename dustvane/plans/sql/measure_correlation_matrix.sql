WITH numbered AS (
    SELECT *, list_position(['temperature', 'humidity', 'pm2_5', 'pm10'], measure) AS place
    FROM site_hour_values
)
SELECT
    district, x.measure AS measure_a, y.measure AS measure_b, count(*) AS site_hours,
    CASE WHEN max(x.value) - min(x.value) >= 1e-9
        AND max(y.value) - min(y.value) >= 1e-9
        THEN corr(x.value, y.value)
    END AS correlation
FROM numbered x JOIN numbered y USING (site_id, hour_start) JOIN sites USING (site_id)
WHERE x.place < y.place AND district IS NOT NULL
GROUP BY ALL
