WITH outcomes(rule_kind, column_name, is_broken) AS (
    SELECT 'foreign_key', 'city_id', city_id NOT IN (SELECT city_id FROM cities) FROM hourly_facts
    UNION ALL SELECT 'foreign_key', 'time_id', time_id NOT IN (SELECT time_id FROM time_slots) FROM hourly_facts
    UNION ALL SELECT 'not_null',
        unnest(['temperature_c', 'humidity_pct', 'precipitation_mm', 'wind_speed_kmh', 'energy_kwh']),
        unnest([temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, energy_kwh]) IS NULL
    FROM hourly_facts
    UNION ALL SELECT 'range', unnest(['humidity_pct', 'precipitation_mm', 'wind_speed_kmh', 'energy_kwh']),
        unnest([humidity_pct NOT BETWEEN 0 AND 100, precipitation_mm < 0, wind_speed_kmh < 0, energy_kwh < 0])
    FROM hourly_facts
    UNION ALL SELECT 'unique', 'municipality_code', count(*) OVER (PARTITION BY municipality_code) > 1
    FROM municipality_lookup
)
SELECT rule_kind, column_name, count(*) AS checked, count(*) FILTER (is_broken) AS violations,
    violations = 0 AS passed
FROM outcomes GROUP BY rule_kind, column_name
