-- uses: solar_responses
SELECT file_path, len(expected) AS expected_days, len(listed) AS listed_days,
    len(list_filter(expected, lambda d: NOT list_contains(listed, d))) AS missing_days,
    listed_days - (expected_days - missing_days) AS surplus_entries,
    listed IS NOT DISTINCT FROM expected AS dates_match, offset_matches
FROM solar_responses
