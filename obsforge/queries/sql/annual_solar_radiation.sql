-- uses: enriched
SELECT city, year, count(*) AS solar_days, count(radiation_kwh_m2_day) AS measured_days,
    sum(radiation_kwh_m2_day) AS radiation_kwh_m2
FROM (SELECT DISTINCT city, year, local_date, radiation_kwh_m2_day FROM enriched WHERE matched_solar)
GROUP BY ALL
