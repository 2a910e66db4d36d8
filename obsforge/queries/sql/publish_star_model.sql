-- uses: publishable
SELECT unnest(['dim_city', 'dim_date', 'dim_hour', 'dim_time', 'fact_solar_day', 'fact_hourly', 'enriched_data']) AS table_name,
    unnest(['city_id', 'local_date', 'hour', 'time_id', 'city_id|local_date', 'source_row', 'source_row']) AS primary_key,
    unnest([count(DISTINCT city_id), count(DISTINCT local_date), count(DISTINCT hour), count(DISTINCT time_id),
        count(DISTINCT (city_id, local_date)), count(*), count(*)]) AS row_count
FROM publishable
