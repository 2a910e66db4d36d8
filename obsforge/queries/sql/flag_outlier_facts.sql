WITH cells AS (
    SELECT source_row, city_id, unnest(range(5)) AS place,
        unnest(['temperature_c', 'humidity_pct', 'precipitation_mm', 'wind_speed_kmh', 'energy_kwh']) AS measure,
        unnest([temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, energy_kwh]) AS x
    FROM hourly_facts
), quartiles AS (
    SELECT city_id, measure, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM cells GROUP BY ALL
), flagged AS (
    SELECT *, (q3 - q1 >= 1e-9 AND greatest(q1 - x, x - q3) > 1.5 * (q3 - q1) + 1e-9) IS TRUE AS is_outside
    FROM cells JOIN quartiles USING (city_id, measure)
)
SELECT source_row, city_id, bool_or(is_outside AND place = 0) AS outlier_temperature_c,
    bool_or(is_outside AND place = 1) AS outlier_humidity_pct,
    bool_or(is_outside AND place = 2) AS outlier_precipitation_mm,
    bool_or(is_outside AND place = 3) AS outlier_wind_speed_kmh,
    bool_or(is_outside AND place = 4) AS outlier_energy_kwh, bool_or(is_outside) AS is_outlier,
    coalesce(string_agg(measure, '|' ORDER BY place) FILTER (is_outside), '') AS outlier_fields
FROM flagged GROUP BY ALL
