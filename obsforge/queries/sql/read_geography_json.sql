-- uses: lookup_records
SELECT file_path, record_no, city, city_key, country_code,
    CASE WHEN $number(geoname_id) % 1 = 0 THEN geoname_id::BIGINT END AS geoname_id,
    $number(elevation_m) AS elevation_m
FROM lookup_records WHERE source_name = 'geography'
