-- uses: typed_feed
UNPIVOT (
    SELECT row_id, city, observation_time, year, month,
        temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, energy_kwh
    FROM typed_feed WHERE city IS NOT NULL
) ON temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, energy_kwh
INTO NAME measure VALUE reading
