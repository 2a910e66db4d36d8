-- uses: enriched
SELECT city, year,
    row_number() OVER (PARTITION BY city, year ORDER BY energy_kwh DESC, observation_time) AS peak_rank,
    observation_time, energy_kwh, temperature_c, is_holiday
FROM enriched QUALIFY peak_rank <= 5
