WITH slots AS (
    SELECT *, row_number() OVER (ORDER BY observation_time) AS slot FROM time_slots
), marks AS (
    SELECT city, slot FROM hourly_facts JOIN cities USING (city_id) JOIN slots USING (time_id)
    UNION ALL SELECT city, unnest([0, (SELECT count(*) + 1 FROM slots)]) FROM cities
), steps AS (
    SELECT city, slot AS before, lead(slot) OVER (PARTITION BY city ORDER BY slot) AS after FROM marks
)
SELECT city, opening.observation_time AS gap_start, closing.observation_time AS gap_end,
    after - before - 1 AS missing_hours
FROM steps JOIN slots opening ON opening.slot = before + 1 JOIN slots closing ON closing.slot = after - 1
WHERE after - before > 1
