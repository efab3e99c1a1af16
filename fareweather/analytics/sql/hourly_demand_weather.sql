SELECT
    hour_start,
    count(spent) AS num_trips,
    coalesce(sum(spent), 0) AS total_spent,
    avg(trip_duration_minutes) AS avg_trip_duration,
    count(DISTINCT pickup_location_id) AS active_zones,
    temperature, wind_speed,
    coalesce(weather_category, 'Unknown') AS weather_category
FROM feed_hours
LEFT JOIN valid_trips USING (hour_start)
LEFT JOIN archived_hours USING (hour_start)
GROUP BY ALL
