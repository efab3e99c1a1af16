SELECT
    source_file, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    fare_amount, tip_amount, passenger_count, trip_distance, payment_code AS payment_type, reasons
FROM trip_records
WHERE reasons != ''
