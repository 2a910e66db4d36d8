-- uses: raw_measure_cells, clean_rows
WITH cells AS (
    SELECT 'before' AS stage, measure, cell IS NULL AS is_null, reading FROM raw_measure_cells
    UNION ALL
    SELECT 'after', measure, false, reading FROM (UNPIVOT clean_rows
        ON temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, energy_kwh
        INTO NAME measure VALUE reading)
)
SELECT stage, measure, count(*) AS row_count, count(*) FILTER (is_null) AS null_count,
    count(reading) AS number_count, avg(reading) AS mean, stddev_samp(reading) AS std,
    min(reading) AS minimum, quantile_cont(reading, 0.25) AS q1, quantile_cont(reading, 0.5) AS q2,
    quantile_cont(reading, 0.75) AS q3, max(reading) AS maximum
FROM cells GROUP BY ALL
