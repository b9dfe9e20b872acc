SELECT
    window_start, avg_temperature, avg_humidity, avg_temperature_humidity_index,
    weather_record_count
FROM paired_windows
WHERE scope = 'days' AND weather_record_count > 0
