SELECT
    pickup_location_id, dropoff_location_id,
    count(*) FILTER (weather_category = 'Rainy') AS rainy_trips,
    count(*) FILTER (weather_category = 'Clear') AS clear_trips,
    median(trip_duration_minutes) FILTER (weather_category = 'Rainy') AS rainy_median_minutes,
    median(trip_duration_minutes) FILTER (weather_category = 'Clear') AS clear_median_minutes,
    rainy_median_minutes / clear_median_minutes AS delay_ratio
FROM trips_with_weather
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY pickup_location_id, dropoff_location_id
HAVING rainy_trips > 0 AND clear_trips > 0
