WITH rides AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY pickup_location_id) AS from_origin,
        count(*) OVER (PARTITION BY pickup_location_id, dropoff_location_id, pickup_hour) AS in_hour
    FROM valid_trips
    WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
)
SELECT
    pickup_location_id, dropoff_location_id,
    count(*) AS num_trips,
    count(*) / any_value(from_origin) AS origin_share,
    (
        SELECT count(*) FROM rides back
        WHERE back.pickup_location_id = rides.dropoff_location_id
            AND back.dropoff_location_id = rides.pickup_location_id
    ) AS return_trips,
    avg(trip_duration_minutes) AS avg_trip_duration,
    avg(distance_km) AS avg_distance,
    avg(fare_amount) AS avg_fare_amount,
    first(pickup_hour ORDER BY in_hour DESC, pickup_hour) AS busiest_hour
FROM rides
GROUP BY pickup_location_id, dropoff_location_id
