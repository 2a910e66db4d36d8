-- uses: observations
SELECT city, count(*) AS hours, CASE WHEN count(DISTINCT temperature_c) > 1 AND count(DISTINCT energy_kwh) > 1
    THEN corr(temperature_c, energy_kwh) END AS correlation
FROM observations GROUP BY city
