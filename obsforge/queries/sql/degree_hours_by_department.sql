-- uses: enriched
SELECT coalesce(department_code, 'UNKNOWN') AS department_code, year, month,
    count(DISTINCT city) AS city_count, count(*) AS hours, count(reference_temperature_c) AS rated_hours,
    sum(degrees_above_reference_c) AS degree_hours_above, sum(degrees_below_reference_c) AS degree_hours_below,
    sum(energy_kwh) AS total_energy_kwh
FROM enriched GROUP BY ALL
