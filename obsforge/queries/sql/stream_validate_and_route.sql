-- uses: typed_feed
SELECT row_id, city, observation_time,
    CASE WHEN NOT has_identity THEN 'INVALID_IDENTITY_COORDINATE_OR_PROVENANCE'
        WHEN precipitation_mm IS NULL THEN 'MISSING_OR_INVALID_PRECIPITATION'
        WHEN temperature_c + humidity_pct + wind_speed_kmh + energy_kwh IS NULL THEN 'NEEDS_IMPUTATION'
        ELSE 'VALID' END AS route,
    route IN ('NEEDS_IMPUTATION', 'VALID') AS is_accepted
FROM typed_feed
