-- uses: observations=clean_base, enriched
SELECT * EXCLUDE (city_key, null_cells) FROM enriched
