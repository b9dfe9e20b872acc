SELECT DISTINCT sensor_id, event_time, a AS temperature, b AS humidity
FROM live
WHERE feed = 'weather'
