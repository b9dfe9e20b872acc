SELECT batch_id, window_start, weather_record_count, pm_record_count FROM main_output
