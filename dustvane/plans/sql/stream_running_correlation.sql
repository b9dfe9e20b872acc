WITH batches AS (SELECT DISTINCT batch_id FROM sensor_messages),
so_far AS (
    SELECT
        batches.batch_id, window_start, feed, count(*) AS n,
        printf('%.3f', sum(a::DECIMAL(38, 9))::DOUBLE / count(*))::DOUBLE AS mean
    FROM batches JOIN accepted ON accepted.batch_id <= batches.batch_id
    GROUP BY ALL
),
windows AS (
    SELECT
        batch_id, sum(n) AS n,
        if(count(*) = 2, max(mean) FILTER (feed = 'weather'), NULL) AS t,
        if(count(*) = 2, max(mean) FILTER (feed = 'pm'), NULL) AS p
    FROM so_far
    GROUP BY batch_id, window_start
)
SELECT
    batch_id, coalesce(sum(n), 0)::BIGINT AS readings, count(t) AS aligned_windows,
    if(min(t) < max(t) AND min(p) < max(p), printf('%.4f', corr(t, p))::DOUBLE, NULL) AS correlation
FROM batches LEFT JOIN windows USING (batch_id)
GROUP BY batch_id
