-- uses: feed_values, observations
WITH quartiles AS (
    SELECT city, measure, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM (UNPIVOT observations ON temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, energy_kwh
        INTO NAME measure VALUE x)
    GROUP BY ALL
)
SELECT row_id, measure, city, observation_time, reading, if(reading < q1, 'LOW', 'HIGH') AS direction
FROM feed_values JOIN quartiles USING (city, measure)
WHERE observation_time IS NOT NULL AND q3 - q1 >= 1e-9
    AND greatest(q1 - reading, reading - q3) > 1.5 * (q3 - q1) + 1e-9
