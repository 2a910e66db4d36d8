-- uses: weather_responses
SELECT file_path, retrieved_at, is_intact, city_id, city, latitude, longitude, base_load_kwh,
    unnest(range(1, json_array_length(series[1])::BIGINT + 1)) AS entry_no,
    strptime(unnest(json_extract_string(series[1], '$[*]')), '%Y-%m-%dT%H:%M') AS observation_time,
    unnest(json_extract_string(series[2], '$[*]'))::DOUBLE AS temperature_c,
    unnest(json_extract_string(series[3], '$[*]'))::DOUBLE AS humidity_pct,
    unnest(json_extract_string(series[4], '$[*]'))::DOUBLE AS precipitation_mm,
    unnest(json_extract_string(series[5], '$[*]'))::DOUBLE AS wind_speed_kmh
FROM weather_responses WHERE status = 'OK'
