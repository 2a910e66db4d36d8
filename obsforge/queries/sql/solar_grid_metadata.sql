-- uses: solar_responses
SELECT file_path, city, latitude AS requested_latitude, longitude AS requested_longitude,
    try_cast(json_extract(doc, '$.latitude')::TEXT AS DOUBLE) AS response_latitude,
    try_cast(json_extract(doc, '$.longitude')::TEXT AS DOUBLE) AS response_longitude,
    try_cast(json_extract(doc, '$.elevation')::TEXT AS DOUBLE) AS response_elevation_m,
    json_extract_string(doc, '$.daily_units.shortwave_radiation_sum') AS radiation_unit,
    json_extract_string(doc, '$.daily_units.daylight_duration') AS daylight_unit,
    json_extract_string(doc, '$.daily_units.sunshine_duration') AS sunshine_unit
FROM solar_responses JOIN cities USING (city_id) WHERE is_well_formed
