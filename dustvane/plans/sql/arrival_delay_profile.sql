WITH delays AS (
    SELECT
        feed, coalesce(device_model, 'unknown') AS device_model, count(*) AS readings,
        count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 10) AS late,
        list(delay ORDER BY delay) AS ascending
    FROM stored LEFT JOIN sensors USING (sensor_id)
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (ascending),
    ascending[(50 * readings + 99) // 100] AS p50_seconds,
    ascending[(95 * readings + 99) // 100] AS p95_seconds,
    ascending[(99 * readings + 99) // 100] AS p99_seconds,
    ascending[readings] AS max_seconds
FROM delays
