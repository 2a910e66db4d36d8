-- uses: ingested_hours
-- All that the run from archive to model returns but the noisy energy.
WITH valid AS (
    SELECT city, $key(city) AS city_key, observation_time::DATE AS local_date,
        coalesce(precipitation_mm >= 0, false) AS has_rain,
        if(temperature_c BETWEEN -90 AND 60, temperature_c, NULL) AS t,
        if(humidity_pct BETWEEN 0 AND 100, humidity_pct, NULL) AS h,
        if(wind_speed_kmh >= 0, wind_speed_kmh, NULL) AS w
    FROM ingested_hours
), filled AS (
    SELECT *, coalesce(t, median(t) OVER donors) AS temperature_c,
        has_rain AND least(count(t) OVER donors, count(h) OVER donors, count(w) OVER donors) > 0 AS survives
    FROM valid WINDOW donors AS (PARTITION BY has_rain, city, date_trunc('month', local_date))
), matched AS (
    SELECT *, city_key IN (SELECT $key(city) FROM geography_lookup WHERE COLUMNS(*) IS NOT NULL)
        AND city_key IN (SELECT $key(city) FROM municipality_lookup WHERE COLUMNS(*) IS NOT NULL)
        AND city_key IN (SELECT $key(city) FROM thermal_lookup WHERE COLUMNS(*) IS NOT NULL)
        AND local_date IN (SELECT local_date FROM calendar_lookup WHERE COLUMNS(*) IS NOT NULL)
        AND city_key || local_date IN (
            SELECT $key(city) || local_date FROM solar_lookup WHERE COLUMNS(*) IS NOT NULL) AS is_complete
    FROM filled
)
SELECT city, count(*) AS ingested_rows, count(*) FILTER (NOT survives) AS rejected_rows,
    count(*) FILTER (survives AND t + h + w IS NULL) AS imputed_rows,
    count(*) FILTER (survives AND NOT is_complete) AS incomplete_rows,
    count(*) FILTER (survives AND is_complete) AS published_rows,
    count(DISTINCT local_date) FILTER (survives AND is_complete) AS solar_days,
    avg(temperature_c) FILTER (survives AND is_complete) AS avg_temperature_c
FROM matched GROUP BY city
