SELECT a AS pm2_5, level AS air_quality_level, count(*) AS readings
FROM accepted JOIN levels ON a > above AND a <= up_to
WHERE feed = 'pm'
GROUP BY ALL
