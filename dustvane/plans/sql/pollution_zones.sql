WITH RECURSIVE polluted AS (SELECT * FROM mapped_days WHERE round(day_pm2_5, 6) > 35.4),
reached (reading_date, site_id, member_id) AS (
    SELECT reading_date, site_id, site_id FROM polluted
    UNION
    SELECT r.reading_date, r.site_id, other_id
    FROM reached r
    JOIN neighbouring_days n ON n.reading_date = r.reading_date AND n.site_id = member_id
    WHERE round(other_pm2_5, 6) > 35.4
)
SELECT reading_date, site_id, day_pm2_5, min(member_id) AS zone_id, count(*) AS zone_sites
FROM polluted JOIN reached USING (reading_date, site_id)
GROUP BY ALL
