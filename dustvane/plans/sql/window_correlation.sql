SELECT batch_id, count(*) AS windows, temperature_pm25_correlation FROM main_output GROUP BY ALL
