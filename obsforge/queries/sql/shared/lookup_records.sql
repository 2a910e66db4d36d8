-- uses: lookup_cells
-- One row of text cells per record, with the columns of all layouts.
SELECT *, nullif($key(city), '') AS city_key FROM (
    PIVOT (SELECT * FROM lookup_cells WHERE record_no > 0)
    ON name IN ('city', 'country_code', 'geoname_id', 'elevation_m', 'local_date', 'holiday_name',
        'is_holiday', 'is_weekend', 'shortwave_radiation_sum_mj_m2', 'daylight_seconds',
        'sunshine_seconds', 'municipality_code', 'municipality_name', 'department_code',
        'department_name', 'divipola_year', 'reference_temperature_c', 'parameter_scope', 'hour',
        'day_period')
    USING max(content) GROUP BY file_path, source_name, record_no
)
