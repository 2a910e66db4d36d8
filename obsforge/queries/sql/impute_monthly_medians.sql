-- uses: typed_feed
WITH cells AS (
    SELECT row_id, city, year, month,
        unnest(['temperature_c', 'humidity_pct', 'wind_speed_kmh', 'energy_kwh']) AS measure,
        unnest([temperature_c, humidity_pct, wind_speed_kmh, energy_kwh]) AS reading
    FROM typed_feed WHERE city IS NOT NULL AND observation_time IS NOT NULL
)
SELECT row_id, measure, city, count(reading) OVER peers AS donors, median(reading) OVER peers AS filled_value
FROM cells WINDOW peers AS (PARTITION BY city, year, month, measure) QUALIFY reading IS NULL
