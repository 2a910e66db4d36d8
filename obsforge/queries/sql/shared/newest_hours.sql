-- uses: weather_entries
SELECT * FROM weather_entries
WHERE is_intact AND observation_time IS NOT NULL AND temperature_c IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, observation_time
    ORDER BY retrieved_at DESC, file_path DESC, entry_no DESC) = 1
