-- uses: observations
SELECT city, count(*) AS hours, min(observation_time) AS first_time, max(observation_time) AS last_time,
    avg(temperature_c) AS avg_temperature_c, avg(energy_kwh) AS avg_energy_kwh,
    sum(energy_kwh) AS total_energy_kwh,
    row_number() OVER (ORDER BY round(sum(energy_kwh), 2) DESC, city) AS energy_rank
FROM observations GROUP BY city
