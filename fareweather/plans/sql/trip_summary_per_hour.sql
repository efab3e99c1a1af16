SELECT
    pickup_hour,
    coalesce(weather_category, 'Unknown') AS weather_category,
    count(*) AS num_trips,
    round(avg(trip_duration_minutes)::DECIMAL(18, 8), 2)::DECIMAL(10, 2) AS avg_trip_duration,
    round(avg(coalesce(tip_percentage, 0))::DECIMAL(18, 8), 2)::DECIMAL(10, 2)
        AS avg_tip_percentage,
    round(avg(fare_amount)::DECIMAL(18, 8), 2)::DECIMAL(10, 2) AS avg_fare_amount,
    round(avg(distance_km)::DECIMAL(18, 8), 2)::DECIMAL(10, 2) AS avg_distance,
    min(fare_amount) AS min_fare,
    max(fare_amount) AS max_fare,
    round(stddev_samp(fare_amount)::DECIMAL(18, 8), 2)::DECIMAL(10, 2) AS stddev_fare
FROM facts
LEFT JOIN archived_profile USING (pickup_hour, pickup_day_of_week)
GROUP BY ALL
