-- uses: typed_feed
SELECT city, observation_time,
    if(count(DISTINCT (city_id, time_id, latitude, longitude, synthetic_energy, meaning)) = 1,
        'ACCEPTED', 'CONFLICT') AS status,
    count(*) AS deliveries, min(row_id) AS first_row_id,
    if(status = 'ACCEPTED', max(temperature_c), NULL) AS temperature_c,
    if(status = 'ACCEPTED', max(humidity_pct), NULL) AS humidity_pct,
    if(status = 'ACCEPTED', max(precipitation_mm), NULL) AS precipitation_mm,
    if(status = 'ACCEPTED', max(wind_speed_kmh), NULL) AS wind_speed_kmh,
    if(status = 'ACCEPTED', max(energy_kwh), NULL) AS energy_kwh
FROM typed_feed WHERE has_identity GROUP BY city, observation_time
