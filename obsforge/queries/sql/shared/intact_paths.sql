SELECT file_path
FROM (SELECT file_path, file_text FROM api_responses UNION ALL SELECT file_path, file_text FROM lookup_files)
JOIN file_manifest m USING (file_path)
GROUP BY file_path HAVING bool_and(m.sha256 = sha256(file_text))
