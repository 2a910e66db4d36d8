-- uses: lookup_uses, lookup_keys
SELECT lookup_name, key_text, 'UNMATCHED' AS side, count(*) AS observations
FROM lookup_uses WHERE NOT is_matched GROUP BY ALL
UNION ALL
SELECT lookup_name, key_text, 'UNUSED', 0 FROM lookup_keys ANTI JOIN lookup_uses USING (lookup_name, key_text)
