-- uses: typed_feed
-- Each typed row with what cleaning does to it and, at the last rule, its group's medians.
WITH by_text AS (
    SELECT *, min(row_id) OVER (PARTITION BY r.city_id, r.time_id, r.observation_time, r.city,
        r.latitude, r.longitude, r.temperature_c, r.humidity_pct, r.precipitation_mm,
        r.wind_speed_kmh, r.energy_kwh, r.synthetic_energy) AS first_of_text
    FROM typed_feed
), by_meaning AS (
    SELECT *, min(row_id) OVER (PARTITION BY city_id, time_id, observation_time, city, latitude,
        longitude, synthetic_energy, meaning) AS first_of_meaning
    FROM by_text
), repeats AS (
    SELECT *, CASE WHEN row_id <> first_of_text THEN 'EXACT'
        WHEN NOT has_identity THEN 'INVALID_IDENTITY_COORDINATE_OR_PROVENANCE'
        WHEN row_id <> first_of_meaning THEN 'NORMALIZED' END AS fate
    FROM by_meaning
), conflicts AS (
    SELECT * REPLACE (coalesce(fate, CASE
        WHEN count(*) OVER (PARTITION BY fate, city, observation_time) > 1 THEN 'CONFLICTING_CITY_TIME_KEY'
        WHEN precipitation_mm IS NULL THEN 'MISSING_OR_INVALID_PRECIPITATION' END) AS fate)
    FROM repeats
), medians AS (
    SELECT *,
        coalesce(temperature_c, median(temperature_c) OVER donors) AS filled_temperature,
        coalesce(humidity_pct, median(humidity_pct) OVER donors) AS filled_humidity,
        coalesce(wind_speed_kmh, median(wind_speed_kmh) OVER donors) AS filled_wind,
        coalesce(energy_kwh, median(energy_kwh) OVER donors) AS filled_energy,
        concat_ws('|', if(temperature_c IS NULL, 'temperature_c', NULL),
            if(humidity_pct IS NULL, 'humidity_pct', NULL),
            if(wind_speed_kmh IS NULL, 'wind_speed_kmh', NULL),
            if(energy_kwh IS NULL, 'energy_kwh', NULL)) AS imputed_fields
    FROM conflicts
    WINDOW donors AS (PARTITION BY fate, city, year, month)
)
SELECT * REPLACE (coalesce(fate, if(
    filled_temperature + filled_humidity + filled_wind + filled_energy IS NULL,
    'MISSING_METRIC_WITHOUT_GROUP_DONOR', 'CLEAN')) AS fate)
FROM medians
