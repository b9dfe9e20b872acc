SELECT
    comparison_id, window_start,
    coalesce(s.weather_record_count + s.pm_record_count, 0) AS single_readings,
    coalesce(d.weather_record_count + d.pm_record_count, 0) AS distributed_readings,
    CASE
        WHEN d.partial_rows IS NULL THEN 'only_single'
        WHEN s.partial_rows IS NULL THEN 'only_distributed'
        WHEN s.weather_record_count <> d.weather_record_count
            OR s.pm_record_count <> d.pm_record_count THEN 'counts_differ'
        WHEN greatest(
            abs(s.avg_temperature - d.avg_temperature),
            abs(s.avg_humidity - d.avg_humidity),
            abs(s.avg_temperature_humidity_index - d.avg_temperature_humidity_index),
            abs(s.avg_pm2_5 - d.avg_pm2_5),
            abs(s.avg_pm10 - d.avg_pm10)
        ) > 0.0015 THEN 'means_differ'
        ELSE 'equal'
    END AS status
FROM (FROM run_comparisons JOIN merged_records ON output_root = single_root) s
FULL JOIN (FROM run_comparisons JOIN merged_records ON output_root = distributed_root) d
    USING (comparison_id, window_start)
