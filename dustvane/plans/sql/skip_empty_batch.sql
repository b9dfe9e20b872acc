SELECT batch_id, count(window_start) > 0 AS has_folder, count(window_start) AS rows_written
FROM (SELECT DISTINCT batch_id FROM sensor_messages) LEFT JOIN main_output USING (batch_id)
GROUP BY batch_id
