SELECT
    batch_id,
    count(*) AS output_rows,
    count(DISTINCT window_start) AS unique_windows,
    min(window_start) AS first_window,
    max(window_start) AS last_window,
    sum(weather_record_count)::BIGINT AS weather_records,
    sum(pm_record_count)::BIGINT AS pm_records,
    temperature_pm25_correlation
FROM main_output
GROUP BY ALL
