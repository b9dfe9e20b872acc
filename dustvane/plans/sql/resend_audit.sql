WITH times AS (
    SELECT feed, sensor_id, event_time, count(*) AS copies, count(DISTINCT (a, b)) AS versions
    FROM identified
    GROUP BY ALL
)
SELECT
    feed, sensor_id, sum(copies)::BIGINT AS readings, count(*) AS distinct_times,
    sum(copies - versions)::BIGINT AS resends,
    count(*) FILTER (versions > 1) AS conflicting_times, max(copies) AS max_copies
FROM times
GROUP BY ALL
HAVING max_copies > 1
