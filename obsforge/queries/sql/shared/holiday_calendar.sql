-- uses: responses
WITH lists AS (
    SELECT year(start_date) AS year, retrieved_at, file_path, json_transform(doc,
        '[{"date": "VARCHAR", "localName": "VARCHAR", "countryCode": "VARCHAR",
           "global": "BOOLEAN", "types": ["VARCHAR"]}]') AS days
    FROM responses
    WHERE source_name = 'holidays' AND is_intact AND json_type(doc) = 'ARRAY' AND start_date IS NOT NULL
), newest AS (
    SELECT * FROM lists
    WHERE len(days) = len(list_filter(days, lambda d: d.countryCode = 'CO' AND year($date(d.date)) = year))
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY retrieved_at DESC, file_path DESC) = 1
), names AS (
    SELECT d.date::DATE AS local_date, string_agg(DISTINCT d.localName, '; ' ORDER BY d.localName) AS listed
    FROM (SELECT unnest(days) AS d FROM newest)
    WHERE d.global AND list_contains(d.types, 'Public')
    GROUP BY ALL
), dates AS (
    SELECT unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY))::DATE AS local_date
    FROM newest
)
SELECT local_date, coalesce(listed, 'No festivo') AS holiday_name, listed IS NOT NULL AS is_holiday,
    isodow(local_date) > 5 AS is_weekend, NOT (is_holiday OR is_weekend) AS is_business_day
FROM dates LEFT JOIN names USING (local_date)
