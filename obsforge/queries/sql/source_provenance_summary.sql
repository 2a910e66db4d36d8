-- uses: intact_paths
SELECT source_name, count(*) AS file_count, count(*) FILTER (file_path IN (FROM intact_paths)) AS intact_files,
    sum(strlen(file_text))::BIGINT AS size_bytes, count(DISTINCT city_id) AS city_count,
    (SELECT count(DISTINCT source_url) FROM file_manifest JOIN api_responses own USING (file_path)
        WHERE own.source_name = r.source_name) AS url_count,
    min(retrieved_at) AS first_retrieved_at, max(retrieved_at) AS last_retrieved_at
FROM api_responses r GROUP BY source_name
