-- uses: feed_values
WITH fences AS (
    SELECT city, measure, quantile_cont(reading, 0.25) AS q1, quantile_cont(reading, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM feed_values GROUP BY city, measure
)
SELECT city, measure, count(*) AS value_count, q1, q3, if(abs(low) < 1e-9, 0, low) AS lower_fence,
    if(abs(high) < 1e-9, 0, high) AS upper_fence, q3 - q1 < 1e-9 AS skipped_zero_iqr,
    count(*) FILTER (q3 - q1 >= 1e-9 AND greatest(low - reading, reading - high) > 1e-9) AS outliers
FROM feed_values JOIN fences USING (city, measure) GROUP BY ALL
