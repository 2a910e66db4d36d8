-- Each raw row (r) with its cells read as numbers, a local time and a flag.
WITH pieces AS (
    SELECT r, regexp_extract($trim(r.observation_time),
        '^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)[ T]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d))?(Z|[+-]\d\d:[0-5]\d)?$',
        ['d', 'h', 'm', 's', 'zone']) AS t
    FROM raw_observations r
), shifted AS (
    SELECT *, CASE t.zone WHEN '' THEN -300 WHEN 'Z' THEN 0 ELSE
        if(t.zone[1] = '-', -1, 1) * (60 * try_cast(t.zone[2:3] AS INT) + try_cast(t.zone[5:6] AS INT))
    END AS zone_minutes
    FROM pieces
)
SELECT r, r.row_id,
    $number(r.city_id) AS city_id,
    $number(r.time_id) AS time_id,
    CASE WHEN abs(zone_minutes) <= 1080 THEN try_cast(replace(t.d, '/', '-') AS DATE) + to_seconds(
        3600 * try_cast(t.h AS INT) + 60 * (try_cast(t.m AS INT) - zone_minutes - 300)
        + coalesce(try_cast(t.s AS INT), 0))
    END AS observation_time,
    $number(r.latitude) AS latitude,
    $number(r.longitude) AS longitude,
    $number(r.temperature_c) AS temperature_c,
    $number(r.humidity_pct) AS humidity_pct,
    $number(r.precipitation_mm) AS precipitation_mm,
    $number(r.wind_speed_kmh) AS wind_speed_kmh,
    $number(r.energy_kwh) AS energy_kwh,
    CASE WHEN lower($trim(r.synthetic_energy)) IN ('true', '1', '1.0') THEN true
        WHEN lower($trim(r.synthetic_energy)) IN ('false', '0', '0.0') THEN false
    END AS synthetic_energy,
    $plain(r.city) AS plain_city
FROM shifted
