WITH dated AS (
    SELECT *, date_trunc('month', pickup_datetime) AS trip_month FROM trip_records
)
SELECT
    source_file, file_month,
    count(*) AS num_rows,
    count(*) FILTER (trip_month = file_month) AS in_month,
    count(*) FILTER (trip_month < file_month) AS before_month,
    count(*) FILTER (trip_month > file_month) AS after_month,
    min(pickup_datetime) AS first_pickup,
    max(pickup_datetime) AS last_pickup,
    count(*) - count(pickup_datetime) AS null_pickup,
    count(*) - count(passenger_count) AS null_passengers,
    count(*) - count(tip_amount) AS null_tip
FROM dated
GROUP BY ALL
