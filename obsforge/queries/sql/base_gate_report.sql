-- uses: typed_feed
WITH broken AS (
    SELECT row_id, (n.city_id % 1 = 0 AND n.time_id % 1 = 0) IS NOT TRUE AS whole_ids,
        list_count([n.latitude, n.longitude, n.temperature_c, n.humidity_pct, n.precipitation_mm,
            n.wind_speed_kmh, n.energy_kwh]) < 7 AS finite_numbers,
        coalesce(r.synthetic_energy, '') NOT IN ('True', 'False') AS strict_flag,
        coalesce(r.synthetic_energy, '') = 'False' AS synthetic_mark,
        city IS NULL OR f.observation_time IS NULL AS key_present,
        NOT key_present AND count(*) OVER (PARTITION BY city, f.observation_time) > 1 AS key_unique,
        f.time_id IS NOT NULL AND f.observation_time IS NOT NULL
            AND date_trunc('hour', f.observation_time) IS DISTINCT FROM date_trunc('hour', t.observation_time)
            AS time_agrees
    FROM typed_feed f LEFT JOIN time_slots t ON t.time_id = f.time_id
), outcomes AS (
    UNPIVOT (
        SELECT *, whole_ids OR finite_numbers OR strict_flag OR synthetic_mark OR key_present
            OR key_unique OR time_agrees AS any_rule
        FROM broken
    ) ON COLUMNS(* EXCLUDE (row_id)) INTO NAME rule_name VALUE is_broken
)
SELECT rule_name, count(*) AS checked, count(*) FILTER (is_broken) AS violations,
    min(row_id) FILTER (is_broken) AS first_row_id
FROM outcomes GROUP BY rule_name
