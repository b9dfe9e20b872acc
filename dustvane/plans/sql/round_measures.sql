SELECT
    hour_start,
    sum(printf('%.3f', a + 0.05::DOUBLE * b)::DECIMAL(38, 9))::DOUBLE / count(*) AS mean_index,
    printf('%.3f', mean_index)::DOUBLE AS to_three_places,
    printf('%.4f', mean_index)::DOUBLE AS to_four_places
FROM measured
WHERE feed = 'weather'
GROUP BY hour_start
