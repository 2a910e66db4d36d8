-- uses: lookup_records
SELECT file_path, record_no, city, city_key,
    $number(reference_temperature_c) AS reference_temperature_c, parameter_scope
FROM lookup_records WHERE source_name = 'thermal'
