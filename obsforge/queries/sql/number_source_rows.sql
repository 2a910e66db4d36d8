-- uses: typed_feed
SELECT row_id, city, observation_time,
    row_number() OVER (ORDER BY city NULLS LAST, observation_time NULLS LAST, row_id) AS source_row
FROM typed_feed
