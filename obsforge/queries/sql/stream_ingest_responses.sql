-- uses: newest_hours
SELECT city, observation_time, temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh,
    file_path, retrieved_at
FROM newest_hours
