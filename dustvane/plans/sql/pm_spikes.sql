WITH centred AS (
    SELECT *, median(a) OVER (PARTITION BY sensor_id, reading_date) AS day_median
    FROM identified
    WHERE feed = 'pm'
),
spread AS (
    SELECT *, median(abs(a - day_median)) OVER sensor_day AS day_mad, count(*) OVER sensor_day AS n
    FROM centred
    WINDOW sensor_day AS (PARTITION BY sensor_id, reading_date)
)
SELECT
    sensor_id, event_time, a AS pm2_5, day_median, day_mad,
    (a - day_median) / (1.4826 * day_mad) AS score
FROM spread
WHERE n >= 12 AND day_mad >= 1e-9 AND abs(score) > 5
