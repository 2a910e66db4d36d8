-- The fields of each line of the CSV and tab-separated files; line 0 is the header.
WITH files AS (
    SELECT file_path, source_name, list_filter(string_split_regex(
        if(source_name = 'hours', regexp_replace(file_text, '#[^\n]*', '', 'g'), file_text), '\r?\n'),
        lambda line: line <> '') AS lines
    FROM lookup_files WHERE source_name IN ('solar', 'calendar', 'hours')
)
SELECT file_path, source_name, record_no, if(source_name = 'hours', string_split(line, chr(9)),
    list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field))) AS fields
FROM (SELECT *, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM files)
