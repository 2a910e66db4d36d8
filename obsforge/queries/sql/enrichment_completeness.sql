-- uses: lookup_uses
SELECT city, year, month, count(DISTINCT source_row) AS observations,
    count(DISTINCT source_row) - count(DISTINCT source_row) FILTER (null_count > 0) AS complete_rows,
    count(DISTINCT source_row) FILTER (NOT is_matched) AS unmatched_rows,
    count(DISTINCT source_row) - complete_rows - unmatched_rows AS null_value_rows,
    coalesce(string_agg(DISTINCT lookup_name, '|' ORDER BY lookup_name) FILTER (null_count > 0), '')
        AS blocking_lookups
FROM lookup_uses GROUP BY city, year, month
