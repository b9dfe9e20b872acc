SELECT
    feed, sensor_id, event_time AS last_seen,
    lead(event_time) OVER timeline AS back_at,
    date_diff('microsecond', event_time, coalesce(
        lead(event_time) OVER timeline, max(event_time) OVER (PARTITION BY feed)
    )) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT feed, sensor_id, event_time FROM identified WHERE abs(delay) <= 48 * 3600)
WINDOW timeline AS (PARTITION BY feed, sensor_id ORDER BY event_time)
QUALIFY gap_seconds > 3 * 3600
