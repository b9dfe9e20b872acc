WITH hours AS (
    SELECT sensor_id, hour_start, avg(a) AS temperature, avg(b) AS humidity, count(*) AS readings
    FROM identified
    WHERE feed = 'weather'
    GROUP BY ALL
),
gaps AS (
    SELECT
        *,
        date_diff('hour', hour_start, lead(hour_start) OVER timeline) AS distance,
        lead(temperature) OVER timeline AS next_temperature,
        lead(humidity) OVER timeline AS next_humidity
    FROM hours
    WINDOW timeline AS (PARTITION BY sensor_id ORDER BY hour_start)
    QUALIFY distance BETWEEN 2 AND 7
)
SELECT *, false AS filled FROM hours
UNION ALL
SELECT
    sensor_id, hour_start + to_hours(step),
    (temperature * (distance - step) + next_temperature * step) / distance,
    (humidity * (distance - step) + next_humidity * step) / distance,
    0, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM gaps)
