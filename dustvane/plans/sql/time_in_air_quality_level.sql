WITH points AS (
    SELECT
        sensor_id, event_time, max(a) AS pm2_5,
        least(
            lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time),
            event_time + INTERVAL 1 HOUR
        ) AS until
    FROM identified
    WHERE feed = 'pm'
    GROUP BY sensor_id, event_time
),
stretches AS (
    SELECT *, (
        epoch_us(least(until, (reading_date + 1)::TIMESTAMP))
        - epoch_us(greatest(event_time, reading_date::TIMESTAMP))
    ) / 1e6 AS held
    FROM (SELECT *, unnest([event_time::DATE, event_time::DATE + 1]) AS reading_date FROM points)
)
SELECT
    sensor_id, reading_date, level AS air_quality_level,
    sum(held) AS held_seconds, sum(held * pm2_5) / sum(held) AS avg_pm2_5
FROM stretches JOIN levels ON pm2_5 > above AND pm2_5 <= up_to
WHERE held > 0
GROUP BY ALL
