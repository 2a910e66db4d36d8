-- uses: observations, lookup_versions
WITH lookups AS (
    SELECT false AS is_after, * FROM lookup_versions WHERE is_held
    UNION ALL
    SELECT true, * FROM lookup_versions
    QUALIFY row_number() OVER (PARTITION BY lookup_name, city_key, local_date ORDER BY is_held) = 1
), context AS (
    SELECT g.is_after, o.source_row, o.city_id, o.time_id, o.local_date, o.hour,
        g.country_code, g.geoname_id, g.elevation_m, c.holiday_name, c.is_holiday, c.is_weekend,
        s.shortwave_radiation_sum_mj_m2, s.daylight_seconds, s.sunshine_seconds,
        m.municipality_code, m.municipality_name, m.department_code, m.department_name, m.divipola_year,
        t.reference_temperature_c, t.parameter_scope,
        greatest(o.temperature_c - t.reference_temperature_c, 0) AS degrees_above_reference_c,
        greatest(t.reference_temperature_c - o.temperature_c, 0) AS degrees_below_reference_c
    FROM observations o
    JOIN lookups g ON g.lookup_name = 'geography_lookup' AND g.city_key = o.city_key
    JOIN lookups m ON m.lookup_name = 'municipality_lookup' AND m.city_key = o.city_key AND m.is_after = g.is_after
    JOIN lookups t ON t.lookup_name = 'thermal_lookup' AND t.city_key = o.city_key AND t.is_after = g.is_after
    JOIN lookups c ON c.lookup_name = 'calendar_lookup' AND c.local_date = o.local_date AND c.is_after = g.is_after
    JOIN lookups s ON s.lookup_name = 'solar_lookup' AND s.city_key = o.city_key
        AND s.local_date = o.local_date AND s.is_after = g.is_after
    WHERE humidity_pct BETWEEN 0 AND 100 AND precipitation_mm >= 0 AND wind_speed_kmh >= 0 AND energy_kwh >= 0
), published AS (
    SELECT * FROM context WHERE COLUMNS(*) IS NOT NULL
), tables AS (
    SELECT is_after, 'dim_city' AS table_name, city_id::TEXT AS key_text,
        to_json(struct_pack(country_code, geoname_id, elevation_m, municipality_code, municipality_name,
            department_code, department_name, divipola_year, reference_temperature_c, parameter_scope)) AS fields
    FROM published
    UNION SELECT is_after, 'dim_date', local_date::TEXT, to_json(struct_pack(holiday_name, is_holiday, is_weekend))
    FROM published
    UNION SELECT is_after, 'dim_hour', hour::TEXT, json_object() FROM published
    UNION SELECT is_after, 'dim_time', time_id::TEXT, json_object() FROM published
    UNION SELECT is_after, 'fact_solar_day', city_id || '|' || local_date,
        to_json(struct_pack(shortwave_radiation_sum_mj_m2, daylight_seconds, sunshine_seconds))
    FROM published
    UNION SELECT is_after, 'fact_hourly', source_row::TEXT,
        to_json(struct_pack(degrees_above_reference_c, degrees_below_reference_c))
    FROM published
), compared AS (
    SELECT table_name, key_text, any_value(fields) FILTER (NOT is_after) AS earlier,
        any_value(fields) FILTER (is_after) AS later
    FROM tables GROUP BY ALL
)
SELECT table_name, key_text,
    CASE WHEN earlier IS NULL THEN 'INSERTED' WHEN later IS NULL THEN 'DELETED' ELSE 'UPDATED' END AS change_kind,
    coalesce(array_to_string(list_sort(
        [name FOR name IN json_keys(earlier) IF (earlier ->> name) <> (later ->> name)]), '|'), '') AS changed_fields
FROM compared WHERE earlier IS DISTINCT FROM later
