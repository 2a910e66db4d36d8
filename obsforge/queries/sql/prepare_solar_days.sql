-- uses: solar_days
SELECT * FROM solar_days
