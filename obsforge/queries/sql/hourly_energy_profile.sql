-- uses: observations
SELECT hour, count(*) AS observations, avg(energy_kwh) AS avg_energy_kwh,
    row_number() OVER (ORDER BY avg(energy_kwh) DESC, hour) AS energy_rank, energy_rank <= 5 AS is_top_five
FROM observations GROUP BY hour
