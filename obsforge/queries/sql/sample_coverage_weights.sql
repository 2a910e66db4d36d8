-- uses: observations
SELECT city, year, month, count(*) AS population_rows, least(20, count(*)) AS sample_rows,
    population_rows / sample_rows AS sample_weight
FROM observations GROUP BY city, year, month
