SELECT * EXCLUDE (scope, batch_id, avg_temperature_humidity_index)
FROM paired_windows
WHERE scope = 'on time'
