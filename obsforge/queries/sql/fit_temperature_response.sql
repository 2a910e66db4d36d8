-- uses: enriched
WITH points AS (
    SELECT city, abs(temperature_c - reference_temperature_c) AS x, energy_kwh AS y,
        observation_time < TIMESTAMP '2025-07-01' AS is_training
    FROM enriched WHERE reference_temperature_c IS NOT NULL
), lines AS (
    SELECT city, count(*) AS train_rows, if(max(x) - min(x) < 1e-9, 0, regr_slope(y, x)) AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM points WHERE is_training GROUP BY city
)
SELECT city, train_rows, count(*) FILTER (NOT is_training) AS test_rows, intercept AS intercept_kwh,
    slope AS slope_kwh_per_degree, sqrt(avg((y - intercept - slope * x) ** 2) FILTER (NOT is_training)) AS test_rmse
FROM lines JOIN points USING (city) GROUP BY ALL
