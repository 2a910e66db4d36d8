-- uses: enriched
SELECT city, local_date, count(*) AS hours, min(temperature_c) AS min_temperature_c,
    max(temperature_c) AS max_temperature_c, avg(temperature_c) AS avg_temperature_c,
    if(bool_or(precipitation_mm IS NULL OR precipitation_mm < 0), NULL, sum(precipitation_mm))
        AS total_precipitation_mm,
    sum(energy_kwh) AS total_energy_kwh, radiation_kwh_m2_day,
    sunshine_seconds / nullif(daylight_seconds, 0) AS sunshine_fraction
FROM enriched GROUP BY ALL
