-- uses: clean_observations
SELECT *, year(observation_time) AS year, month(observation_time) AS month,
    day(observation_time) AS day, hour(observation_time) AS hour, 'America/Bogota' AS timezone,
    observation_time + INTERVAL 5 HOURS AS observation_time_utc,
    contains(outlier_fields, 'temperature_c') AS outlier_temperature_c,
    contains(outlier_fields, 'humidity_pct') AS outlier_humidity_pct,
    contains(outlier_fields, 'precipitation_mm') AS outlier_precipitation_mm,
    contains(outlier_fields, 'wind_speed_kmh') AS outlier_wind_speed_kmh,
    contains(outlier_fields, 'energy_kwh') AS outlier_energy_kwh,
    observation_time::DATE AS local_date, $key(city) AS city_key
FROM clean_observations
