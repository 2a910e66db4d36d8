WITH lacking AS (
    SELECT city, observation_time::DATE AS local_date, count(*) AS hours
    FROM (SELECT *, unnest((SELECT list(time_id) FROM time_slots)) AS time_id FROM cities)
    ANTI JOIN hourly_facts USING (city_id, time_id)
    JOIN time_slots USING (time_id)
    GROUP BY ALL
), runs AS (
    SELECT *, local_date - (row_number() OVER (PARTITION BY city ORDER BY local_date))::INT AS run
    FROM lacking
)
SELECT city, min(local_date) AS start_date, max(local_date) AS end_date,
    sum(hours)::BIGINT AS missing_hours
FROM runs GROUP BY city, run
