-- uses: feed_fates
SELECT coalesce(city, '') AS city, count(*) AS raw_rows,
    count(*) FILTER (fate IN ('EXACT', 'NORMALIZED')) AS duplicate_rows,
    count(*) FILTER (fate = 'INVALID_IDENTITY_COORDINATE_OR_PROVENANCE') AS identity_rejects,
    count(*) FILTER (fate = 'CONFLICTING_CITY_TIME_KEY') AS conflict_rejects,
    count(*) FILTER (fate = 'MISSING_OR_INVALID_PRECIPITATION') AS precipitation_rejects,
    count(*) FILTER (fate = 'MISSING_METRIC_WITHOUT_GROUP_DONOR') AS donor_rejects,
    count(*) FILTER (fate = 'CLEAN') AS clean_rows,
    count(*) FILTER (fate = 'CLEAN' AND imputed_fields <> '') AS imputed_rows
FROM feed_fates GROUP BY ALL
