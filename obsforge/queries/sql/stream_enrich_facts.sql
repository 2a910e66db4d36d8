-- uses: enriched
SELECT source_row, city, observation_time, elevation_m, municipality_code, is_business_day,
    radiation_kwh_m2_day, degrees_above_reference_c, degrees_below_reference_c, enrichment_status
FROM enriched
