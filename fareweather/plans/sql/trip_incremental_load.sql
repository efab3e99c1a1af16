SELECT
    source_file,
    if(source_file < 'trips_2023', 1, 2) AS load_run,
    count(*) AS rows_read,
    count(*) FILTER (reasons = '') AS rows_loaded,
    count(*) FILTER (reasons != '') AS rows_rejected,
    coalesce(sum(fare_amount) FILTER (reasons = ''), 0) AS fare_total
FROM trip_records
GROUP BY source_file
