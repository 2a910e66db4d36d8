-- uses: feed_fates
WITH once AS (
    SELECT * FROM feed_fates WHERE fate <> 'EXACT'
), cells AS (
    SELECT unnest(['city_id', 'time_id', 'latitude', 'longitude', 'temperature_c', 'humidity_pct',
            'precipitation_mm', 'wind_speed_kmh', 'energy_kwh']) AS subject,
        unnest([r.city_id, r.time_id, r.latitude, r.longitude, r.temperature_c, r.humidity_pct,
            r.precipitation_mm, r.wind_speed_kmh, r.energy_kwh]) AS cell,
        unnest([n.city_id, n.time_id, n.latitude, n.longitude, n.temperature_c, n.humidity_pct,
            n.precipitation_mm, n.wind_speed_kmh, n.energy_kwh]) AS number,
        unnest([city_id, time_id, latitude, longitude, temperature_c, humidity_pct,
            precipitation_mm, wind_speed_kmh, energy_kwh]) AS valid
    FROM once
)
SELECT 'city_values_normalized' AS counter, '' AS subject, count(*) AS total
FROM once WHERE coalesce(r.city, '') <> coalesce(city, '')
UNION ALL SELECT 'invalid_datetimes', '', count(r.observation_time) - count(observation_time) FROM once
UNION ALL SELECT 'numeric_parse_failures', subject, count(cell) - count(number) FROM cells GROUP BY subject
UNION ALL SELECT 'out_of_domain_values', subject, count(number) - count(valid)
FROM cells WHERE subject NOT IN ('city_id', 'time_id') GROUP BY subject
UNION ALL SELECT 'raw_rows', '', count(*) FROM raw_observations
UNION ALL SELECT 'duplicates_removed', '', count(*) FROM feed_fates WHERE fate IN ('EXACT', 'NORMALIZED')
UNION ALL SELECT 'rows_rejected', reason, (SELECT count(*) FROM once WHERE fate = reason)
FROM unnest(['INVALID_IDENTITY_COORDINATE_OR_PROVENANCE', 'CONFLICTING_CITY_TIME_KEY',
    'MISSING_OR_INVALID_PRECIPITATION', 'MISSING_METRIC_WITHOUT_GROUP_DONOR']) reasons(reason)
UNION ALL SELECT 'imputed_cells', unnest(['temperature_c', 'humidity_pct', 'wind_speed_kmh', 'energy_kwh']),
    unnest([count(filled_temperature) - count(temperature_c), count(filled_humidity) - count(humidity_pct),
        count(filled_wind) - count(wind_speed_kmh), count(filled_energy) - count(energy_kwh)])
FROM once WHERE fate IN ('CLEAN', 'MISSING_METRIC_WITHOUT_GROUP_DONOR')
UNION ALL SELECT 'clean_rows', '', count(*) FROM once WHERE fate = 'CLEAN'
