-- uses: enriched
WITH baselines AS (
    SELECT city, year, month, hour, avg(energy_kwh) AS baseline FROM enriched WHERE is_business_day GROUP BY ALL
)
SELECT local_date, holiday_name, count(DISTINCT city) AS city_count, count(*) AS hours,
    sum(energy_kwh) AS energy_kwh, sum(baseline) AS baseline_kwh,
    sum(energy_kwh) / nullif(sum(baseline), 0) AS energy_ratio
FROM enriched JOIN baselines USING (city, year, month, hour) WHERE is_holiday GROUP BY ALL
