SELECT
    pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount,
    tip_amount, trip_duration_minutes, distance_km, temperature, humidity, wind_speed,
    weather_condition, weather_category
FROM facts LEFT JOIN archived_profile USING (pickup_hour, pickup_day_of_week)
