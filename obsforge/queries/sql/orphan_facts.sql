SELECT * FROM (
    SELECT source_row, city_id, time_id, city_id NOT IN (SELECT city_id FROM cities) AS lacks_city,
        time_id NOT IN (SELECT time_id FROM time_slots) AS lacks_time
    FROM hourly_facts
) WHERE lacks_city OR lacks_time
