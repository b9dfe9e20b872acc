SELECT
    topic, date_trunc('minute', arrived_at) AS minute_start, count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    count(*) - count(msg_key) AS keyless, count(*) - count(reason) AS accepted,
    count(reason) / count(*) AS reject_rate
FROM logged
GROUP BY ALL
