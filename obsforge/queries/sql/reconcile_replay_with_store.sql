-- uses: newest_hours, observations
WITH hours AS (
    SELECT city, a.file_path IS NOT NULL AS is_replayed, s.source_row IS NOT NULL AS is_stored,
        is_replayed AND is_stored AS on_both,
        on_both AND a.temperature_c IS DISTINCT FROM s.temperature_c AS t,
        on_both AND a.humidity_pct IS DISTINCT FROM s.humidity_pct AS h,
        on_both AND a.precipitation_mm IS DISTINCT FROM s.precipitation_mm AS p,
        on_both AND a.wind_speed_kmh IS DISTINCT FROM s.wind_speed_kmh AS w
    FROM newest_hours a FULL JOIN observations s USING (city, observation_time)
)
SELECT city, count(*) FILTER (NOT is_stored) AS only_replayed, count(*) FILTER (NOT is_replayed) AS only_stored,
    count(*) FILTER (on_both AND NOT (t OR h OR p OR w)) AS equal_hours,
    count(*) FILTER (t OR h OR p OR w) AS changed_hours, count(*) FILTER (t) AS temperature_changes,
    count(*) FILTER (h) AS humidity_changes, count(*) FILTER (p) AS precipitation_changes,
    count(*) FILTER (w) AS wind_changes
FROM hours GROUP BY city
