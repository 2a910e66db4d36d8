-- uses: publishable
SELECT city, year, month, count(*) AS hours, avg(temperature_c) AS avg_temperature_c,
    sum(energy_kwh) AS total_energy_kwh, count(DISTINCT local_date) AS solar_days,
    sum(radiation_kwh_m2_day) FILTER (hour_no = 1) AS radiation_kwh_m2
FROM (SELECT *, row_number() OVER (PARTITION BY city, local_date) AS hour_no FROM publishable)
GROUP BY ALL
