-- uses: lookup_records, intact_paths
WITH layouts(source_name, needed) AS (VALUES
    ('geography', ['city', 'country_code', 'geoname_id', 'elevation_m']),
    ('calendar', ['local_date', 'holiday_name', 'is_holiday', 'is_weekend']),
    ('solar', ['city', 'local_date', 'shortwave_radiation_sum_mj_m2', 'daylight_seconds', 'sunshine_seconds']),
    ('municipalities', ['city', 'municipality_code', 'municipality_name', 'department_code',
        'department_name', 'divipola_year']),
    ('thermal', ['city', 'reference_temperature_c', 'parameter_scope']),
    ('hours', ['hour', 'day_period'])
), named AS (
    SELECT file_path, list(DISTINCT name) AS names, bool_or(record_no > 0 AND content IS NOT NULL
        AND name IN ('geoname_id', 'elevation_m', 'reference_temperature_c',
            'shortwave_radiation_sum_mj_m2', 'daylight_seconds', 'sunshine_seconds')
        AND $number(content) IS NULL) AS has_text_for_number
    FROM lookup_cells GROUP BY file_path
), records AS (
    SELECT file_path, CASE source_name
            WHEN 'calendar' THEN ($date(local_date))::TEXT
            WHEN 'solar' THEN city_key || '|' || $date(local_date)
            WHEN 'hours' THEN CASE WHEN $number(hour) IN (FROM range(24)) THEN ($number(hour))::TEXT END
            ELSE city_key END AS record_key,
        CASE source_name
            WHEN 'calendar' THEN (is_holiday IN ('True', 'False') AND is_weekend IN ('True', 'False')) IS NOT TRUE
            WHEN 'solar' THEN $number(shortwave_radiation_sum_mj_m2) < 0 OR $number(sunshine_seconds) < 0
                OR $number(sunshine_seconds) > $number(daylight_seconds)
                OR $number(daylight_seconds) NOT BETWEEN 0 AND 86400
            WHEN 'municipalities' THEN (regexp_full_match(municipality_code, '\d{5}')
                AND municipality_code[1:2] = department_code) IS NOT TRUE
        END AS breaks_rule
    FROM lookup_records
), per_file AS (
    SELECT file_path, count(*) AS records, count(record_key) AS keyed,
        count(DISTINCT record_key) AS distinct_keys, bool_or(breaks_rule) AS breaks_rule
    FROM records GROUP BY file_path
)
SELECT file_path, source_name,
    CASE WHEN names IS NULL THEN 'UNREADABLE' WHEN NOT list_has_all(names, needed) THEN 'MISSING_COLUMN'
        WHEN keyed < records THEN 'BAD_KEY' WHEN distinct_keys < records THEN 'REPEATED_KEY'
        WHEN has_text_for_number OR breaks_rule THEN 'BAD_VALUE' ELSE 'OK' END AS status,
    if(names IS NULL, NULL, coalesce(records, 0)) AS record_count,
    status = 'OK' AND file_path IN (FROM intact_paths) AS is_accepted
FROM lookup_files
LEFT JOIN layouts USING (source_name)
LEFT JOIN named USING (file_path)
LEFT JOIN per_file USING (file_path)
