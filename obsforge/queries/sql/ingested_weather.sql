-- uses: ingested_hours
-- All that ingestion returns but the noisy energy.
SELECT city, observation_time, dense_rank() OVER (ORDER BY city) AS city_id,
    dense_rank() OVER (ORDER BY observation_time) AS time_id,
    temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh,
    base_load_kwh * CASE WHEN hour(observation_time) BETWEEN 18 AND 21 THEN 1.25
        WHEN hour(observation_time) BETWEEN 7 AND 9 THEN 1.15 ELSE 1 END
        * (1 + 0.015 * abs(temperature_c - 22)) * (1 + 0.005 * coalesce(precipitation_mm, 0)) AS expected_kwh,
    true AS synthetic_energy
FROM ingested_hours
