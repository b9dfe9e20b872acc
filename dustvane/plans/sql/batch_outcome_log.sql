WITH written AS (SELECT batch_id, count(*) AS windows FROM main_output GROUP BY ALL)
SELECT
    batch_id,
    count(*) AS messages,
    count(*) FILTER (feed IS NULL) AS other_topic,
    count(*) FILTER (feed = 'weather' AND reason IS NULL) AS weather_accepted,
    count(*) FILTER (feed = 'pm' AND reason IS NULL) AS pm_accepted,
    count(*) FILTER (feed IS NOT NULL AND reason IS NOT NULL) AS rejected,
    coalesce(max(windows), 0) AS joined_windows,
    if(joined_windows > 0, 'written', 'skipped') AS outcome
FROM logged LEFT JOIN written USING (batch_id)
GROUP BY batch_id
