-- uses: solar_days
WITH held AS (
    SELECT $key(city) AS city_key, local_date,
        [shortwave_radiation_sum_mj_m2, daylight_seconds, sunshine_seconds] AS earlier
    FROM solar_lookup
), incoming AS (
    SELECT $key(city) AS city_key, local_date,
        [shortwave_radiation_sum_mj_m2, daylight_seconds, sunshine_seconds] AS later
    FROM solar_days
    WHERE (list_min(later) < 0 OR sunshine_seconds > daylight_seconds OR daylight_seconds > 86400) IS NOT TRUE
)
SELECT city_key, local_date, coalesce(later, earlier)[1] AS shortwave_radiation_sum_mj_m2,
    coalesce(later, earlier)[2] AS daylight_seconds, coalesce(later, earlier)[3] AS sunshine_seconds,
    CASE WHEN earlier IS NULL THEN 'INSERTED' WHEN later IS NOT NULL AND later IS DISTINCT FROM earlier
        THEN 'UPDATED' ELSE 'UNCHANGED' END AS change_kind
FROM held FULL JOIN incoming USING (city_key, local_date)
