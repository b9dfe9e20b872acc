WITH deviations AS (
    SELECT sensor_id, district, hour_start, ln(avg(a) / median(avg(a)) OVER peers) AS deviation
    FROM measured
    WHERE feed = 'pm' AND district IS NOT NULL AND abs(delay) <= 48 * 3600 AND a > 0
    GROUP BY sensor_id, district, hour_start
    WINDOW peers AS (PARTITION BY district, hour_start)
    QUALIFY count(*) OVER peers >= 3
)
SELECT
    sensor_id, district, count(*) AS hours_used,
    regr_slope(deviation, epoch(hour_start) / 86400) AS drift_per_day
FROM deviations
GROUP BY ALL
HAVING hours_used >= 24
