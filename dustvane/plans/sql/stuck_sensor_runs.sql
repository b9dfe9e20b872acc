WITH points AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY feed, sensor_id ORDER BY event_time, a, b)
            - row_number() OVER (PARTITION BY feed, sensor_id, a, b ORDER BY event_time) AS run
    FROM (SELECT DISTINCT feed, sensor_id, event_time, a, b FROM identified)
)
SELECT
    feed, sensor_id, min(event_time) AS run_start, max(event_time) AS run_end,
    count(*) AS points, a AS value_a, b AS value_b
FROM points
GROUP BY feed, sensor_id, a, b, run
HAVING count(*) >= 6
