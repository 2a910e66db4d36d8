-- uses: enriched
SELECT floor(elevation_m / 500)::BIGINT * 500 AS band_m, year, month, count(DISTINCT city) AS city_count,
    count(*) AS hours, avg(temperature_c) FILTER (temperature_c BETWEEN -90 AND 60) AS avg_temperature_c,
    avg(humidity_pct) FILTER (humidity_pct BETWEEN 0 AND 100) AS avg_humidity_pct,
    avg(precipitation_mm) FILTER (precipitation_mm >= 0) AS avg_precipitation_mm,
    avg(wind_speed_kmh) FILTER (wind_speed_kmh >= 0) AS avg_wind_speed_kmh,
    avg(energy_kwh) FILTER (energy_kwh >= 0) AS avg_energy_kwh
FROM enriched WHERE elevation_m IS NOT NULL GROUP BY ALL
