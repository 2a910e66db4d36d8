-- uses: observations
SELECT source_row, row_number() OVER (ORDER BY city, observation_time) AS row_position, city_id, time_id,
    observation_time, city, latitude, longitude, temperature_c, humidity_pct, precipitation_mm,
    wind_speed_kmh, energy_kwh, synthetic_energy
FROM observations
