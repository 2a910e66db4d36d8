-- uses: typed_feed
SELECT city, observation_time::DATE AS local_date, count(*) AS readings,
    count(temperature_c) AS temperature_readings, min(temperature_c) AS min_temperature_c,
    max(temperature_c) AS max_temperature_c, avg(temperature_c) AS avg_temperature_c,
    max(wind_speed_kmh) AS max_wind_speed_kmh
FROM typed_feed WHERE city IS NOT NULL AND observation_time IS NOT NULL GROUP BY ALL
