-- The resolved cells of the HTML tables (by position; row 0 is the header) and XML records (by name).
WITH files AS (
    SELECT file_path, source_name, regexp_extract_all(
        regexp_extract(file_text, '(?s)<table[^>]* id="divipola"[^>]*>(.*?)</table>', 1),
        '(?s)<tr[^>]*>(.*?)</tr>', 1) AS records
    FROM lookup_files WHERE source_name = 'municipalities'
    UNION ALL
    SELECT file_path, source_name, regexp_extract_all(
        regexp_replace(regexp_replace(file_text, '(?s)<!--.*?-->', '', 'g'), '<(\w+)/>', '<\1></\1>', 'g'),
        '(?s)<record>(.*?)</record>', 1)
    FROM lookup_files WHERE source_name = 'thermal' AND regexp_matches(file_text, '</parameters>\s*$')
), records AS (
    SELECT file_path, source_name,
        generate_subscripts(records, 1) - (source_name = 'municipalities')::INT AS record_no,
        regexp_extract_all(unnest(records),
            if(source_name = 'thermal', '(?s)<\w+>.*?</\w+>', '(?s)<t[hd][ >].*?</t[hd]>')) AS cells
    FROM files
), resolved AS (
    SELECT *, list_aggregate(list_transform(
        regexp_extract_all(regexp_replace(cell, '<[^>]*>', '', 'g'), '(?s)&#?\w+;|.'),
        lambda piece: CASE WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INT)
            ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"'}[piece], piece) END),
        'string_agg', '') AS content
    FROM (SELECT * EXCLUDE (cells), generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM records)
)
SELECT file_path, source_name, record_no, place, regexp_extract(cell, '<(\w+)', 1) AS tag,
    $trim(content) AS content
FROM resolved
