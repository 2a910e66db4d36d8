-- uses: enriched
SELECT source_row, city_id, time_id, observation_time, city, latitude, longitude,
    * EXCLUDE (source_row, city_id, time_id, observation_time, city, latitude, longitude,
        city_key, year, month, hour, null_cells)
FROM enriched
