-- uses: typed_feed
SELECT city, count(*) AS readings, max(observation_time) AS last_observation_time,
    last(row_id ORDER BY observation_time, row_id) AS last_row_id, count(*) FILTER (delay > 3600) AS late_rows,
    count(*) FILTER (delay < 0) AS early_rows, max(delay) AS max_delay_seconds
FROM (
    SELECT *, floor((epoch_us(r.received_at) - epoch_us(observation_time)) / 1e6)::BIGINT - 18000 AS delay
    FROM typed_feed WHERE city IS NOT NULL AND observation_time IS NOT NULL
) GROUP BY city
