-- uses: intact_paths
SELECT * EXCLUDE (file_text), file_path IN (FROM intact_paths) AS is_intact,
    CASE WHEN json_valid(file_text) THEN file_text::JSON END AS doc,
    coalesce(json_extract(doc, '$.error')::TEXT = 'true', false) AS is_error
FROM api_responses
