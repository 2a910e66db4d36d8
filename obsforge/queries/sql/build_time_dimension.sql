-- uses: parsed_feed
SELECT t AS observation_time, row_number() OVER (ORDER BY t) AS time_id,
    t + INTERVAL 5 HOUR AS observation_time_utc, t::DATE AS observation_date, year(t) AS year,
    month(t) AS month, day(t) AS day, hour(t) AS hour, dayofweek(t) AS weekday
FROM (SELECT DISTINCT observation_time AS t FROM parsed_feed WHERE observation_time IS NOT NULL)
