-- uses: typed_feed
WITH variants(table_name, key_id, n) AS (
    SELECT 'dim_city', city_id, count(*) FROM typed_feed
    WHERE city_id IS NOT NULL AND city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY city_id, city, latitude, longitude
    UNION ALL
    SELECT 'dim_time', time_id, count(*) FROM typed_feed
    WHERE time_id IS NOT NULL AND observation_time IS NOT NULL
    GROUP BY time_id, date_trunc('hour', observation_time)
)
SELECT table_name, key_id, count(*) AS variants, sum(n)::BIGINT AS row_count,
    (sum(n) - max(n))::BIGINT AS minority_rows
FROM variants GROUP BY ALL HAVING count(*) > 1
