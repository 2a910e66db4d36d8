-- uses: city_geography, holiday_calendar, solar_days, city_municipalities
WITH lookups(lookup_name, file_format, service, row_count) AS (
    SELECT 'geography', 'JSON', 'geocoding', count(*) FROM city_geography WHERE status = 'OK'
    UNION ALL SELECT 'calendar', 'CSV', 'holidays', count(*) FROM holiday_calendar
    UNION ALL SELECT 'solar', 'CSV', 'solar', count(*) FROM solar_days
    UNION ALL SELECT 'municipalities', 'HTML', 'municipalities', count(*) FROM city_municipalities WHERE is_found
    UNION ALL SELECT 'thermal', 'XML', NULL, count(*) FROM cities
    UNION ALL SELECT 'hours', 'TXT', NULL, 24
)
SELECT lookup_name, file_format, row_count, count(file_path) AS snapshots,
    max(retrieved_at) AS last_retrieved_at
FROM lookups LEFT JOIN responses ON source_name = service AND is_intact
GROUP BY ALL
