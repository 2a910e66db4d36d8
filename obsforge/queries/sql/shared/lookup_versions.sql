-- uses: validate_lookup_files, read_geography_json, read_calendar_csv, read_solar_csv, read_municipality_html, read_thermal_xml
-- Every stored lookup row, and the newest accepted delivery of each key.
WITH delivered AS (
    SELECT 'geography_lookup' AS lookup_name, * FROM read_geography_json
    UNION ALL BY NAME SELECT 'calendar_lookup' AS lookup_name, * FROM read_calendar_csv
    UNION ALL BY NAME SELECT 'solar_lookup' AS lookup_name, * FROM read_solar_csv
    UNION ALL BY NAME SELECT 'municipality_lookup' AS lookup_name, * FROM read_municipality_html
    UNION ALL BY NAME SELECT 'thermal_lookup' AS lookup_name, * FROM read_thermal_xml
), held AS (
    SELECT 'geography_lookup' AS lookup_name, * FROM geography_lookup
    UNION ALL BY NAME SELECT 'calendar_lookup' AS lookup_name, * FROM calendar_lookup
    UNION ALL BY NAME SELECT 'solar_lookup' AS lookup_name, * FROM solar_lookup
    UNION ALL BY NAME SELECT 'municipality_lookup' AS lookup_name, * FROM municipality_lookup
    UNION ALL BY NAME SELECT 'thermal_lookup' AS lookup_name, * FROM thermal_lookup
)
SELECT *, $key(city) AS city_key, true AS is_held FROM held
UNION ALL BY NAME
SELECT delivered.*, false AS is_held
FROM delivered JOIN validate_lookup_files USING (file_path) JOIN lookup_files USING (file_path)
WHERE is_accepted
QUALIFY row_number() OVER (
    PARTITION BY lookup_name, city_key, local_date ORDER BY retrieved_at DESC, file_path DESC) = 1
