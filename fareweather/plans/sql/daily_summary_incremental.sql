SELECT
    pickup_date, pickup_location_id,
    count(*) AS num_trips,
    sum(fare_amount) AS fare_total,
    sum(coalesce(tip_amount, 0)) AS tip_total,
    avg(trip_duration_minutes) AS avg_trip_duration,
    max(fare_amount) AS max_fare
FROM latest_valid_trips
GROUP BY ALL
