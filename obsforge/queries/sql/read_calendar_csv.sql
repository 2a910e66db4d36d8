-- uses: lookup_records
SELECT *, NOT (is_holiday OR is_weekend) AS is_business_day FROM (
    SELECT file_path, record_no, $date(local_date) AS local_date, holiday_name,
        CASE is_holiday WHEN 'True' THEN true WHEN 'False' THEN false END AS is_holiday,
        CASE is_weekend WHEN 'True' THEN true WHEN 'False' THEN false END AS is_weekend
    FROM lookup_records WHERE source_name = 'calendar'
)
