SELECT f.*, c.city, c.latitude, c.longitude, $key(c.city) AS city_key, t.observation_time,
    t.observation_time::DATE AS local_date, year(t.observation_time) AS year,
    month(t.observation_time) AS month, hour(t.observation_time) AS hour
FROM hourly_facts f
JOIN cities c USING (city_id)
JOIN time_slots t USING (time_id)
