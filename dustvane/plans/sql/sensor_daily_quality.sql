WITH judged AS (
    SELECT *, CASE
        WHEN event_time IS NULL THEN 'no_time'
        WHEN abs(delay) > 48 * 3600 THEN 'wrong_clock'
        WHEN (isfinite(a) AND isfinite(b)) IS NOT TRUE THEN 'no_measure'
        WHEN feed = 'weather' AND (a < -35 OR a > 60 OR b < 0 OR b > 100) THEN 'implausible'
        WHEN feed = 'pm' AND (a < 0 OR a > b OR b > 1000) THEN 'implausible'
        ELSE 'clean'
    END AS verdict
    FROM stored
)
SELECT
    feed, coalesce(sensor_id, '') AS sensor_id, received_at::DATE AS received_date,
    count(*) AS total_rows,
    count(*) FILTER (verdict = 'no_time') AS no_time,
    count(*) FILTER (verdict = 'wrong_clock') AS wrong_clock,
    count(*) FILTER (verdict = 'no_measure') AS no_measure,
    count(*) FILTER (verdict = 'implausible') AS implausible,
    count(*) FILTER (verdict = 'clean') AS clean
FROM judged
GROUP BY ALL
