-- uses: observations
SELECT city, year, month, count(*) AS hours, avg(temperature_c) AS avg_temperature_c,
    sum(energy_kwh) AS total_energy_kwh
FROM observations GROUP BY ALL
