-- uses: holiday_calendar
SELECT * FROM holiday_calendar
