-- uses: parsed_feed
-- Valid values only, beside the raw row (r), its numbers (n) and what its measures mean.
SELECT *, city_id IS NOT NULL AND time_id IS NOT NULL AND observation_time IS NOT NULL
    AND city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND synthetic_energy IS NOT NULL AS has_identity
FROM (
    SELECT n.r, n, n.row_id,
        CASE WHEN n.city_id = floor(n.city_id) AND n.city_id > 0 AND n.city_id < 2 ** 53
            THEN n.city_id::BIGINT END AS city_id,
        CASE WHEN n.time_id = floor(n.time_id) AND n.time_id > 0 AND n.time_id < 2 ** 53
            THEN n.time_id::BIGINT END AS time_id,
        n.observation_time, c.city,
        CASE WHEN abs(n.latitude) <= 90 THEN n.latitude END AS latitude,
        CASE WHEN abs(n.longitude) <= 180 THEN n.longitude END AS longitude,
        CASE WHEN n.temperature_c BETWEEN -90 AND 60 THEN n.temperature_c END AS temperature_c,
        CASE WHEN n.humidity_pct BETWEEN 0 AND 100 THEN n.humidity_pct END AS humidity_pct,
        CASE WHEN n.precipitation_mm >= 0 THEN n.precipitation_mm END AS precipitation_mm,
        CASE WHEN n.wind_speed_kmh >= 0 THEN n.wind_speed_kmh END AS wind_speed_kmh,
        CASE WHEN n.energy_kwh >= 0 THEN n.energy_kwh END AS energy_kwh,
        n.synthetic_energy,
        year(n.observation_time) AS year, month(n.observation_time) AS month,
        [
            coalesce('number ' || n.temperature_c, 'text ' || $trim(n.r.temperature_c), 'null'),
            coalesce('number ' || n.humidity_pct, 'text ' || $trim(n.r.humidity_pct), 'null'),
            coalesce('number ' || n.precipitation_mm, 'text ' || $trim(n.r.precipitation_mm), 'null'),
            coalesce('number ' || n.wind_speed_kmh, 'text ' || $trim(n.r.wind_speed_kmh), 'null'),
            coalesce('number ' || n.energy_kwh, 'text ' || $trim(n.r.energy_kwh), 'null')
        ] AS meaning
    FROM parsed_feed n
    LEFT JOIN (SELECT city, $plain(city) AS plain_city FROM cities) c ON c.plain_city = n.plain_city
)
