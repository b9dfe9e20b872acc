SELECT window_start, avg_pm2_5, avg_pm10, pm_record_count
FROM paired_windows
WHERE scope = 'whole log' AND pm_record_count > 0
