-- uses: enriched
SELECT city_id, local_date, count(*) AS hourly_rows, shortwave_radiation_sum_mj_m2, daylight_seconds,
    sunshine_seconds, radiation_kwh_m2_day, daylight_hours, sunshine_hours
FROM enriched WHERE matched_solar GROUP BY ALL
