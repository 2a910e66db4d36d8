-- uses: newest_hours, observations
SELECT city_id, observation_time, source_row,
    if(file_path IS NULL, s.temperature_c, a.temperature_c) AS temperature_c,
    if(file_path IS NULL, s.humidity_pct, a.humidity_pct) AS humidity_pct,
    if(file_path IS NULL, s.precipitation_mm, a.precipitation_mm) AS precipitation_mm,
    if(file_path IS NULL, s.wind_speed_kmh, a.wind_speed_kmh) AS wind_speed_kmh, energy_kwh,
    CASE WHEN source_row IS NULL THEN 'INSERTED' WHEN file_path IS NOT NULL
        AND [a.temperature_c, a.humidity_pct, a.precipitation_mm, a.wind_speed_kmh]
            IS DISTINCT FROM [s.temperature_c, s.humidity_pct, s.precipitation_mm, s.wind_speed_kmh]
        THEN 'UPDATED' ELSE 'UNCHANGED' END AS change_kind
FROM observations s FULL JOIN newest_hours a USING (city_id, observation_time)
