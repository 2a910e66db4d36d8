-- uses: responses
SELECT *, coalesce(offset_matches AND NOT is_error AND listed = expected
    AND len(list_filter(series, lambda s: json_type(s) = 'ARRAY' AND json_array_length(s) = len(listed))) = 4
    AND NOT list_has_any(flatten(list_transform(series[2:], lambda s: json_type(s, '$[*]'))),
        ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']), false) AS is_well_formed
FROM (
    SELECT *, json_extract(doc, ['$.daily.time', '$.daily.shortwave_radiation_sum',
            '$.daily.daylight_duration', '$.daily.sunshine_duration']) AS series,
        coalesce(json_extract_string(doc, '$.daily.time[*]'), []) AS listed,
        coalesce(list_transform(range(end_date - start_date + 1),
            lambda i: (start_date + i::INT)::TEXT), []) AS expected,
        coalesce(json_extract(doc, '$.utc_offset_seconds')::TEXT IN ('-18000', '-18000.0'), false)
            AS offset_matches
    FROM responses WHERE source_name = 'solar'
)
