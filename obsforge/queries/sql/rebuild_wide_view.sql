-- uses: publishable
SELECT source_row, city_id, time_id, observation_time, city, latitude, longitude, temperature_c,
    humidity_pct, precipitation_mm, wind_speed_kmh, energy_kwh, synthetic_energy, local_date, hour,
    day_period, geoname_id, elevation_m, municipality_code, department_code, reference_temperature_c,
    holiday_name, is_business_day, shortwave_radiation_sum_mj_m2, daylight_seconds, sunshine_seconds
FROM publishable
