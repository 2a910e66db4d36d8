SELECT DISTINCT * EXCLUDE (row_id, received_at) FROM raw_observations
