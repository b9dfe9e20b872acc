WITH intervals AS (SELECT unnest([5, 10, 30, 60, 300]) AS trigger_seconds),
cut AS (
    SELECT *, (floor(epoch(arrived_at) / trigger_seconds)::BIGINT + 1) * trigger_seconds AS batch_end
    FROM accepted, intervals
),
batch_windows AS (
    SELECT
        trigger_seconds, batch_end, window_start,
        count(*) AS n,
        sum(batch_end * 1000000 - epoch_us(arrived_at)) / 1e6 AS waited,
        count(DISTINCT feed) = 2 AS written,
        printf('%.3f', (sum(a::DECIMAL(38, 9)) FILTER (feed = 'weather'))::DOUBLE
            / count(*) FILTER (feed = 'weather'))::DOUBLE AS x,
        printf('%.3f', (sum(a::DECIMAL(38, 9)) FILTER (feed = 'pm'))::DOUBLE
            / count(*) FILTER (feed = 'pm'))::DOUBLE AS y
    FROM cut
    GROUP BY trigger_seconds, batch_end, window_start
),
batch_correlations AS (
    SELECT
        trigger_seconds, batch_end, written,
        if(min(x) < max(x) AND min(y) < max(y), printf('%.4f', corr(x, y)), NULL)::DECIMAL(9, 4) AS r
    FROM batch_windows
    WHERE written
    GROUP BY ALL
)
SELECT
    trigger_seconds,
    count(DISTINCT batch_end) AS batches,
    count(DISTINCT batch_end) FILTER (written) AS written_batches,
    count(*) FILTER (written) AS output_rows,
    count(DISTINCT window_start) FILTER (written) AS unique_windows,
    coalesce(sum(n) FILTER (NOT written), 0)::BIGINT AS lost_readings,
    count(DISTINCT batch_end) FILTER (r IS NOT NULL) AS correlated_batches,
    printf('%.4f', sum(r)::DOUBLE / count(r))::DOUBLE AS avg_correlation,
    sum(waited) / sum(n) AS avg_wait_seconds
FROM intervals
LEFT JOIN batch_windows USING (trigger_seconds)
LEFT JOIN batch_correlations USING (trigger_seconds, batch_end, written)
GROUP BY trigger_seconds
