-- uses: parsed_feed
SELECT unnest(['temperature_c', 'humidity_pct', 'precipitation_mm', 'wind_speed_kmh', 'energy_kwh']) AS measure,
    unnest([r.temperature_c, r.humidity_pct, r.precipitation_mm, r.wind_speed_kmh, r.energy_kwh]) AS cell,
    unnest([temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, energy_kwh]) AS reading
FROM parsed_feed
