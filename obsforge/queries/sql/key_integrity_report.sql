WITH key_values(table_name, key_columns, parts) AS (
    SELECT 'cities', unnest(['city_id', 'city', 'municipality_code']),
        unnest([[city_id::TEXT], [city], [municipality_code]]) FROM cities
    UNION ALL SELECT 'time_slots', unnest(['time_id', 'observation_time']),
        unnest([[time_id::TEXT], [observation_time::TEXT]]) FROM time_slots
    UNION ALL SELECT 'hourly_facts', unnest(['source_row', 'city_id|time_id']),
        unnest([[source_row::TEXT], [city_id::TEXT, time_id::TEXT]]) FROM hourly_facts
    UNION ALL SELECT 'raw_observations', 'city_id|time_id', [city_id, time_id] FROM raw_observations
    UNION ALL SELECT 'file_manifest', 'file_path', [file_path] FROM file_manifest
), counted AS (
    SELECT *, list_count(parts) = len(parts) AS is_filled, count(*) AS n FROM key_values GROUP BY ALL
)
SELECT table_name, key_columns, sum(n)::BIGINT AS row_count, sum(if(is_filled, 0, n))::BIGINT AS null_key_rows,
    count(*) FILTER (is_filled) AS distinct_keys, count(*) FILTER (is_filled AND n > 1) AS repeated_keys,
    sum(if(is_filled AND n > 1, n, 0))::BIGINT AS repeated_key_rows, distinct_keys = row_count AS is_valid
FROM counted GROUP BY table_name, key_columns
