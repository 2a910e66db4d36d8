-- uses: lookup_versions
WITH per_key AS (
    SELECT lookup_name, bool_or(is_held) AS is_held,
        count(DISTINCT (country_code, geoname_id, elevation_m, holiday_name, is_holiday, is_weekend,
            shortwave_radiation_sum_mj_m2, daylight_seconds, sunshine_seconds, municipality_code,
            municipality_name, department_code, department_name, divipola_year,
            reference_temperature_c, parameter_scope)) AS versions
    FROM lookup_versions GROUP BY lookup_name, city_key, local_date
)
SELECT lookup_name,
    CASE WHEN NOT is_held THEN 'INSERTED' WHEN versions > 1 THEN 'UPDATED' ELSE 'UNCHANGED' END
        AS change_kind,
    count(*) AS row_count
FROM per_key GROUP BY ALL
