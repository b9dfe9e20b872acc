WITH candidates AS (
    SELECT
        *,
        round(latitude / 0.02)::INTEGER + north::INTEGER AS grid_row,
        (round(longitude / 0.02)::INTEGER + east::INTEGER + 27000) % 18000 - 9000 AS grid_col,
        2 * 6371 * asin(sqrt(
            sin(radians(latitude - 0.02::DOUBLE * grid_row) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(0.02::DOUBLE * grid_row))
                * sin(radians(longitude - 0.02::DOUBLE * grid_col) / 2) ^ 2
        )) AS distance
    FROM mapped_days, range(-3, 4) AS steps_north (north), range(-14, 15) AS steps_east (east)
)
SELECT
    reading_date, grid_row, grid_col, count(*) AS site_count,
    sum(day_pm2_5 / greatest(distance, 0.1) ^ 2) / sum(1 / greatest(distance, 0.1) ^ 2) AS pm2_5
FROM candidates
WHERE distance <= 5
GROUP BY ALL
