SELECT 'calendar_lookup' AS lookup_name, local_date::TEXT AS key_text FROM calendar_lookup
UNION ALL SELECT 'geography_lookup', $key(city) FROM geography_lookup
UNION ALL SELECT 'municipality_lookup', $key(city) FROM municipality_lookup
UNION ALL SELECT 'solar_lookup', $key(city) || '|' || local_date FROM solar_lookup
UNION ALL SELECT 'thermal_lookup', $key(city) FROM thermal_lookup
