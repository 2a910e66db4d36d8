-- uses: enriched
SELECT city, CASE WHEN NOT matched_calendar THEN 'UNKNOWN' WHEN is_holiday THEN 'HOLIDAY'
        WHEN is_weekend THEN 'WEEKEND' ELSE 'BUSINESS' END AS day_type,
    day_period, count(*) AS hours, avg(energy_kwh) AS avg_energy_kwh, avg(temperature_c) AS avg_temperature_c,
    sum(energy_kwh) / nullif(sum(sum(energy_kwh)) OVER (PARTITION BY city), 0) AS energy_share
FROM enriched GROUP BY city, day_type, day_period
