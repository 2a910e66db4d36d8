-- uses: lookup_records
SELECT file_path, record_no, city, city_key, municipality_code, municipality_name, department_code,
    department_name, CASE WHEN $number(divipola_year) % 1 = 0 THEN divipola_year::BIGINT END AS divipola_year
FROM lookup_records WHERE source_name = 'municipalities'
