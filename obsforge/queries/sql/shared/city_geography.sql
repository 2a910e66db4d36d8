-- uses: responses
WITH newest AS (
    SELECT city_id, json_extract(doc, '$.results[*]') AS results FROM responses
    WHERE source_name = 'geocoding' AND is_intact AND NOT is_error AND json_type(doc) = 'OBJECT'
        AND coalesce(json_type(doc, '$.results'), 'NULL') IN ('ARRAY', 'NULL')
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY retrieved_at DESC, file_path DESC) = 1
), places AS (
    SELECT city_id, generate_subscripts(results, 1) AS place_no, json_transform(unnest(results),
        '{"id": "BIGINT", "name": "VARCHAR", "latitude": "DOUBLE", "longitude": "DOUBLE",
          "elevation": "DOUBLE", "feature_code": "VARCHAR", "country_code": "VARCHAR"}') AS p
    FROM newest
), nearest AS (
    SELECT city_id, p, (p.latitude - c.latitude) ** 2 + (p.longitude - c.longitude) ** 2 AS squared_distance
    FROM places JOIN cities c USING (city_id)
    WHERE p.country_code = 'CO' AND p.feature_code IN ('PPLC', 'PPLA', 'PPLA2', 'PPL')
        AND squared_distance IS NOT NULL AND $plain(p.name) IN ($plain(c.city), $plain(c.alt_name))
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY squared_distance, place_no) = 1
)
SELECT city,
    CASE WHEN results IS NULL THEN 'NO_RESPONSE' WHEN squared_distance IS NULL THEN 'NO_CANDIDATE'
        WHEN squared_distance > 0.25 THEN 'TOO_FAR' ELSE 'OK' END AS status,
    if(status = 'OK', p.country_code, NULL) AS country_code,
    if(status = 'OK', p.id, NULL) AS geoname_id,
    if(status = 'OK', p.elevation, NULL) AS elevation_m,
    squared_distance
FROM cities LEFT JOIN newest USING (city_id) LEFT JOIN nearest USING (city_id)
