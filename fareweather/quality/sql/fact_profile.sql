SELECT
    count(*) AS total_trips,
    count(*) FILTER (fare_amount > 0 AND tip_amount > 0) AS trips_with_tips,
    avg(trip_duration_minutes) AS avg_duration
FROM facts
