SELECT
    a AS temperature, b AS humidity,
    printf('%.3f', a + 0.05::DOUBLE * b)::DOUBLE AS temperature_humidity_index, count(*) AS readings
FROM accepted
WHERE feed = 'weather'
GROUP BY ALL
