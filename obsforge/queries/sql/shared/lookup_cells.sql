-- uses: delimited_rows, markup_cells
-- Every cell of every readable lookup file with its column's name; record 0 is a header.
WITH placed AS (
    SELECT file_path, source_name, record_no, generate_subscripts(fields, 1) AS place, unnest(fields) AS content
    FROM delimited_rows
    UNION ALL
    SELECT file_path, source_name, record_no, place, content FROM markup_cells WHERE source_name <> 'thermal'
), objects AS (
    SELECT file_path, generate_subscripts(items, 1) AS record_no, unnest(items) AS item
    FROM (
        SELECT file_path, CASE WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]') END AS items
        FROM lookup_files WHERE source_name = 'geography'
    )
)
SELECT c.file_path, c.source_name, c.record_no, h.content AS name, nullif(c.content, '') AS content
FROM placed c JOIN placed h ON h.file_path = c.file_path AND h.place = c.place AND h.record_no = 0
UNION ALL
SELECT file_path, source_name, record_no, tag, nullif(content, '') FROM markup_cells WHERE source_name = 'thermal'
UNION ALL
SELECT file_path, 'geography', record_no, name, CASE
    WHEN name IN ('geoname_id', 'elevation_m') THEN nullif(json_extract(item, name)::TEXT, 'null')
    WHEN json_type(item, name) = 'VARCHAR' THEN json_extract_string(item, name) END
FROM (SELECT *, unnest(json_keys(item)) AS name FROM objects)
