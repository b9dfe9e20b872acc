SELECT * EXCLUDE (temperature_pm25_correlation) FROM main_output
