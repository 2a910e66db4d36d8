-- uses: feed_fates
SELECT row_id AS source_row, raw_observations.* EXCLUDE (row_id, received_at), fate AS rejection_reason
FROM raw_observations JOIN feed_fates USING (row_id)
WHERE fate NOT IN ('EXACT', 'NORMALIZED', 'CLEAN')
