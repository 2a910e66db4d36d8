-- uses: typed_feed
WITH scored AS (
    SELECT *, (temperature_c - avg(temperature_c) OVER own) / if(
            min(temperature_c) OVER own = max(temperature_c) OVER own, 'inf', stddev_pop(temperature_c) OVER own) AS t,
        (energy_kwh - avg(energy_kwh) OVER own) / if(
            min(energy_kwh) OVER own = max(energy_kwh) OVER own, 'inf', stddev_pop(energy_kwh) OVER own) AS e
    FROM typed_feed WHERE city IS NOT NULL WINDOW own AS (PARTITION BY city)
)
SELECT row_id, city, if(abs(t) < 1e-9, 0, t) AS temperature_zscore, if(abs(e) < 1e-9, 0, e) AS energy_zscore,
    humidity_pct / 100 AS humidity_fraction, ln(1 + precipitation_mm) AS precipitation_log1p
FROM scored
