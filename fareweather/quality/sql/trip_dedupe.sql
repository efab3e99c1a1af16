SELECT
    pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount,
    tip_amount, passenger_count, trip_distance, payment_code AS payment_type,
    count(*) AS copies,
    min(source_file) AS first_file
FROM trip_records
GROUP BY ALL
