-- uses: lookup_uses, lookup_keys
SELECT lookup_name, (SELECT count(*) FROM lookup_keys k WHERE k.lookup_name = u.lookup_name) AS source_rows,
    (SELECT count(*) FROM observations) AS before_rows, count(*) AS after_rows,
    count(*) FILTER (is_matched) AS matched_rows, count(*) FILTER (NOT is_matched) AS unmatched_rows,
    (SELECT count(*) FROM lookup_keys k WHERE k.lookup_name = u.lookup_name)
        - count(DISTINCT key_text) FILTER (is_matched) AS unused_source_keys,
    sum(null_count)::BIGINT AS payload_null_cells
FROM lookup_uses u GROUP BY lookup_name
