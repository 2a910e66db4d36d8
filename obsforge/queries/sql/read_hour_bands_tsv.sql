-- uses: lookup_records
SELECT file_path, record_no, CASE WHEN $number(hour) % 1 = 0 THEN hour::BIGINT END AS hour, day_period
FROM lookup_records WHERE source_name = 'hours'
