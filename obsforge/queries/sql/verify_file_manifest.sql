WITH files AS (
    SELECT file_path, sha256(file_text) AS found, strlen(file_text) AS size_bytes FROM api_responses
    UNION ALL SELECT file_path, sha256(file_text), strlen(file_text) FROM lookup_files
)
SELECT file_path, CASE WHEN found IS NULL THEN 'MISSING' WHEN count(m.sha256) = 0 THEN 'UNLISTED'
        WHEN bool_and(m.sha256 = found) THEN 'OK' ELSE 'CHANGED' END AS status,
    count(m.sha256) AS manifest_rows, size_bytes, if(status = 'OK', NULL, found) AS found_sha256
FROM files FULL JOIN file_manifest m USING (file_path)
GROUP BY file_path, found, size_bytes
