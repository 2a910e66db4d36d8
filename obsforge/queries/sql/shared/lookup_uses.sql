-- uses: enriched
-- One row per observation and stored lookup.
SELECT source_row, city, year, month,
    unnest(['calendar_lookup', 'geography_lookup', 'municipality_lookup', 'solar_lookup', 'thermal_lookup']) AS lookup_name,
    unnest([local_date::TEXT, city_key, city_key, city_key || '|' || local_date, city_key]) AS key_text,
    unnest([matched_calendar, matched_geography, matched_municipalities, matched_solar, matched_thermal]) AS is_matched,
    unnest([null_cells.calendar_lookup, null_cells.geography_lookup, null_cells.municipality_lookup,
        null_cells.solar_lookup, null_cells.thermal_lookup]) AS null_count
FROM enriched
