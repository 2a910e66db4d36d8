-- uses: weather_responses
SELECT file_path, status, if(status = 'OK', json_array_length(series[1])::BIGINT, NULL) AS hour_count,
    coalesce(array_to_string(list_sort(list_filter(json_keys(doc, '$.hourly'), lambda name: name NOT IN
        ('time', 'temperature_2m', 'relative_humidity_2m', 'precipitation', 'wind_speed_10m'))), '|'), '')
        AS extra_fields
FROM weather_responses
