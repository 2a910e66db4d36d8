-- uses: raw_measure_cells
WITH null_counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_id, received_at))) FROM raw_observations)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
), numbers AS (
    SELECT measure AS column_name, count(reading) AS number_count, avg(reading) AS mean,
        stddev_samp(reading) AS std, min(reading) AS minimum, quantile_cont(reading, 0.25) AS q1,
        quantile_cont(reading, 0.5) AS q2, quantile_cont(reading, 0.75) AS q3, max(reading) AS maximum
    FROM raw_measure_cells GROUP BY measure
)
SELECT *, (SELECT count(*) FROM raw_observations) AS row_count,
    (SELECT count(*) FROM raw_observations) - (SELECT count(*) FROM (
        SELECT DISTINCT * EXCLUDE (row_id, received_at) FROM raw_observations)) AS exact_duplicate_rows,
    (SELECT count(*) FROM (SELECT 1 FROM raw_observations
        QUALIFY count(*) OVER (PARTITION BY city, observation_time) > 1)) AS duplicate_key_rows
FROM null_counts LEFT JOIN numbers USING (column_name)
