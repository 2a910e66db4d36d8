-- uses: observations
SELECT source_row, o.city, municipality_code,
    strftime(o.observation_time, '%Y-%m-%dT%H:%M:%S-05:00') AS observation_time,
    strftime(o.observation_time + INTERVAL 5 HOUR, '%Y-%m-%dT%H:%M:%S+00:00') AS observation_time_utc,
    local_date::TEXT AS local_date, 'America/Bogota' AS timezone, temperature_c, humidity_pct,
    precipitation_mm, wind_speed_kmh, energy_kwh, if(synthetic_energy, 'True', 'False') AS synthetic_energy
FROM observations o JOIN cities USING (city_id)
