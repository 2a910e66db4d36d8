-- uses: weather_entries
SELECT file_path, entry_no, city, latitude, longitude, observation_time,
    observation_time + INTERVAL 5 HOUR AS observation_time_utc,
    temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh
FROM weather_entries
