SELECT
    pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount,
    tip_amount, observed_at, temperature, humidity, wind_speed, weather_condition, weather_category
FROM trips_with_weather
