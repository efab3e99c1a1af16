SELECT
    coalesce(weather_category, 'Unknown') AS weather_category,
    count(*) AS num_trips,
    count(*) / (SELECT count(*) FROM valid_trips) AS trip_share,
    avg(trip_duration_minutes) AS avg_trip_duration,
    avg(distance_km) AS avg_distance,
    avg(fare_amount) AS avg_fare_amount,
    avg(passenger_count) AS avg_passengers,
    avg(tip_percentage) AS avg_tip_percentage,
    count(*) FILTER (distance_km <= 2) / count(*) AS short_trip_share
FROM trips_with_weather
GROUP BY 1
