-- uses: weather_entries
SELECT * FROM (
    SELECT DISTINCT city, base_load_kwh, observation_time,
        temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh
    FROM weather_entries
    WHERE is_intact AND observation_time IS NOT NULL AND temperature_c IS NOT NULL
) QUALIFY count(*) OVER (PARTITION BY city, observation_time) = 1
