-- uses: responses
SELECT *, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'NOT_JSON'
    WHEN is_error THEN 'API_ERROR'
    WHEN json_extract_string(doc, '$.timezone') IS DISTINCT FROM 'America/Bogota' THEN 'WRONG_ZONE'
    WHEN len(list_filter(series, lambda s: json_type(s) = 'ARRAY')) < 5 THEN 'MISSING_ARRAY'
    WHEN list_unique(list_transform(series, lambda s: json_array_length(s))) > 1 THEN 'RAGGED'
    WHEN len(list_filter(json_extract_string(series[1], '$[*]'), lambda t: t IS NOT NULL
            AND t IS DISTINCT FROM strftime(try_strptime(t, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M'))) > 0
        OR list_has_any(flatten(list_transform(series[2:], lambda s: json_type(s, '$[*]'))),
            ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']) THEN 'BAD_VALUE'
    WHEN city IS NULL THEN 'UNKNOWN_CITY'
    ELSE 'OK' END AS status
FROM (
    SELECT *, json_extract(doc, ['$.hourly.time', '$.hourly.temperature_2m',
        '$.hourly.relative_humidity_2m', '$.hourly.precipitation', '$.hourly.wind_speed_10m']) AS series
    FROM responses LEFT JOIN cities USING (city_id)
    WHERE source_name = 'weather'
)
