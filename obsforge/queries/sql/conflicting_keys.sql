-- uses: typed_feed
SELECT city, observation_time,
    count(DISTINCT (city_id, time_id, latitude, longitude, synthetic_energy, meaning)) AS versions,
    count(*) AS row_count, min(row_id) AS first_row_id,
    concat_ws('|', if(count(DISTINCT city_id) > 1, 'city_id', NULL),
        if(count(DISTINCT time_id) > 1, 'time_id', NULL),
        if(count(DISTINCT latitude) > 1, 'latitude', NULL),
        if(count(DISTINCT longitude) > 1, 'longitude', NULL),
        if(count(DISTINCT meaning[1]) > 1, 'temperature_c', NULL),
        if(count(DISTINCT meaning[2]) > 1, 'humidity_pct', NULL),
        if(count(DISTINCT meaning[3]) > 1, 'precipitation_mm', NULL),
        if(count(DISTINCT meaning[4]) > 1, 'wind_speed_kmh', NULL),
        if(count(DISTINCT meaning[5]) > 1, 'energy_kwh', NULL),
        if(count(DISTINCT synthetic_energy) > 1, 'synthetic_energy', NULL)) AS differing_fields
FROM typed_feed WHERE has_identity GROUP BY city, observation_time HAVING versions > 1
