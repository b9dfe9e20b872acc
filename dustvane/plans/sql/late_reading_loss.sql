WITH per_batch AS (
    SELECT
        window_start, batch_id,
        count(*) FILTER (feed = 'weather') AS w, count(*) FILTER (feed = 'pm') AS p
    FROM accepted
    GROUP BY ALL
)
SELECT
    window_start,
    sum(w)::BIGINT AS weather_count,
    sum(p)::BIGINT AS pm_count,
    count(*) AS batches_seen,
    count(*) FILTER (w > 0 AND p > 0) AS output_rows,
    sum(if(p = 0, w, 0))::BIGINT AS weather_lost,
    sum(if(w = 0, p, 0))::BIGINT AS pm_lost,
    weather_lost + pm_lost > 0 AND weather_count > 0 AND pm_count > 0 AS recoverable
FROM per_batch
GROUP BY window_start
