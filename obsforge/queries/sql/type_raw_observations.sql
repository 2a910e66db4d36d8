-- uses: typed_feed
SELECT row_id, city_id, time_id, observation_time, city, latitude, longitude, temperature_c, humidity_pct,
    precipitation_mm, wind_speed_kmh, energy_kwh, synthetic_energy,
    observation_time + INTERVAL 5 HOUR AS observation_time_utc, observation_time::DATE AS local_date,
    concat_ws('|', if(city_id IS NULL, 'city_id', NULL), if(time_id IS NULL, 'time_id', NULL),
        if(observation_time IS NULL, 'observation_time', NULL), if(city IS NULL, 'city', NULL),
        if(latitude IS NULL, 'latitude', NULL), if(longitude IS NULL, 'longitude', NULL),
        if(temperature_c IS NULL, 'temperature_c', NULL), if(humidity_pct IS NULL, 'humidity_pct', NULL),
        if(precipitation_mm IS NULL, 'precipitation_mm', NULL),
        if(wind_speed_kmh IS NULL, 'wind_speed_kmh', NULL), if(energy_kwh IS NULL, 'energy_kwh', NULL),
        if(synthetic_energy IS NULL, 'synthetic_energy', NULL)) AS invalid_fields
FROM typed_feed
