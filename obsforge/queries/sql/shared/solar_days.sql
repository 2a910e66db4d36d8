-- uses: solar_responses
SELECT * EXCLUDE (retrieved_at) FROM (
    SELECT city, unnest(listed)::DATE AS local_date,
        unnest(json_extract_string(series[2], '$[*]'))::DOUBLE AS shortwave_radiation_sum_mj_m2,
        unnest(json_extract_string(series[3], '$[*]'))::DOUBLE AS daylight_seconds,
        unnest(json_extract_string(series[4], '$[*]'))::DOUBLE AS sunshine_seconds,
        file_path, retrieved_at
    FROM solar_responses JOIN cities USING (city_id)
    WHERE is_intact AND is_well_formed
) QUALIFY row_number() OVER (PARTITION BY city, local_date ORDER BY retrieved_at DESC, file_path DESC) = 1
