SELECT
    site_id, date_diff('hour', w.hour_start, p.hour_start)::INTEGER AS lag_hours, count(*) AS pairs,
    CASE WHEN max(temperature) - min(temperature) >= 1e-9
        AND max(pm2_5) - min(pm2_5) >= 1e-9
        THEN corr(temperature, pm2_5)
    END AS correlation
FROM hourly_weather w JOIN hourly_pm p USING (site_id)
WHERE abs(lag_hours) <= 12
GROUP BY ALL
