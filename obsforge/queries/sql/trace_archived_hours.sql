-- uses: weather_entries
WITH served AS (
    SELECT *, $key(city) AS city_key, observation_time::DATE AS local_date,
        is_intact AND observation_time IS NOT NULL AND temperature_c IS NOT NULL AS is_hour,
        row_number() OVER equal_hours > 1 AS is_later,
        first(file_path) OVER equal_hours AS first_path, first(entry_no) OVER equal_hours AS first_no
    FROM weather_entries
    WINDOW equal_hours AS (
        PARTITION BY is_intact, city, observation_time, temperature_c, humidity_pct, precipitation_mm,
            wind_speed_kmh
        ORDER BY file_path, entry_no)
), versions AS (
    SELECT *, count(*) FILTER (is_hour AND NOT is_later) OVER (PARTITION BY city, observation_time) AS n
    FROM served
), stopped AS (
    SELECT *, CASE WHEN NOT is_intact THEN 'NOT_INTACT' WHEN NOT is_hour THEN 'EMPTY_HOUR'
        WHEN is_later THEN 'REPEAT' WHEN n > 1 THEN 'CONFLICT'
        WHEN NOT coalesce(precipitation_mm >= 0, false) THEN 'BAD_PRECIPITATION' END AS early
    FROM versions
)
SELECT file_path, entry_no, city, observation_time,
    CASE WHEN early IS NOT NULL THEN early
        WHEN least(count(*) FILTER (temperature_c BETWEEN -90 AND 60) OVER donors,
            count(*) FILTER (humidity_pct BETWEEN 0 AND 100) OVER donors,
            count(*) FILTER (wind_speed_kmh >= 0) OVER donors) = 0 THEN 'NO_DONOR'
        WHEN city_key IN (SELECT $key(city) FROM geography_lookup WHERE COLUMNS(*) IS NOT NULL)
            AND city_key IN (SELECT $key(city) FROM municipality_lookup WHERE COLUMNS(*) IS NOT NULL)
            AND city_key IN (SELECT $key(city) FROM thermal_lookup WHERE COLUMNS(*) IS NOT NULL)
            AND local_date IN (SELECT local_date FROM calendar_lookup WHERE COLUMNS(*) IS NOT NULL)
            AND city_key || local_date IN (
                SELECT $key(city) || local_date FROM solar_lookup WHERE COLUMNS(*) IS NOT NULL)
            THEN 'PUBLISHED'
        ELSE 'INCOMPLETE' END AS outcome,
    if(early = 'REPEAT', first_path, NULL) AS kept_file_path,
    if(early = 'REPEAT', first_no, NULL) AS kept_entry_no
FROM stopped WINDOW donors AS (PARTITION BY early, city, date_trunc('month', local_date))
