-- uses: observations
WITH top_city AS (
    SELECT city, sum(energy_kwh) AS energy FROM observations GROUP BY city ORDER BY round(energy, 2) DESC, city LIMIT 1
), top_hour AS (
    SELECT hour, avg(energy_kwh) AS energy FROM observations GROUP BY hour ORDER BY energy DESC, hour LIMIT 1
)
SELECT count(*) AS observations, count(DISTINCT city) AS city_count,
    min(observation_time) AS first_time, max(observation_time) AS last_time,
    (SELECT city FROM top_city) AS top_city, (SELECT energy FROM top_city) AS top_city_energy_kwh,
    (SELECT hour FROM top_hour) AS top_hour, (SELECT energy FROM top_hour) AS top_hour_avg_energy_kwh
FROM observations
