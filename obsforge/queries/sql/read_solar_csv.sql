-- uses: lookup_records
SELECT * EXCLUDE (filled_cells), filled_cells - (local_date IS NOT NULL)::INT
    - list_count([shortwave_radiation_sum_mj_m2, daylight_seconds, sunshine_seconds]) AS bad_cells
FROM (
    SELECT file_path, record_no, city, city_key, $date(r.local_date) AS local_date,
        $number(r.shortwave_radiation_sum_mj_m2) AS shortwave_radiation_sum_mj_m2,
        $number(r.daylight_seconds) AS daylight_seconds,
        $number(r.sunshine_seconds) AS sunshine_seconds,
        list_count([r.local_date, r.shortwave_radiation_sum_mj_m2, r.daylight_seconds, r.sunshine_seconds])
            AS filled_cells
    FROM lookup_records r WHERE source_name = 'solar'
)
