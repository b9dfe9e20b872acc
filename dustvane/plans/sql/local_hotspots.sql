SELECT
    site_id, reading_date, day_pm2_5, count(other_id) AS neighbours,
    median(other_pm2_5) AS neighbour_median,
    neighbours >= 3 AND day_pm2_5 - 1.5 * neighbour_median > 1e-9 AS hotspot
FROM mapped_days LEFT JOIN neighbouring_days USING (site_id, reading_date)
GROUP BY site_id, reading_date, day_pm2_5
