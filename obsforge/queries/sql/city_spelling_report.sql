SELECT spelling, $key(spelling) AS city_key, by_form.city, by_key.city AS key_city, row_count
FROM (SELECT city AS spelling, count(*) AS row_count FROM raw_observations WHERE city IS NOT NULL GROUP BY ALL)
LEFT JOIN cities by_form ON $plain(by_form.city) = $plain(spelling)
LEFT JOIN cities by_key ON $key(by_key.city) = $key(spelling)
