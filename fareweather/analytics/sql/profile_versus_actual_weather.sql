SELECT
    coalesce(typical.weather_category, 'Unknown') AS profile_category,
    coalesce(actual.weather_category, 'Unknown') AS actual_category,
    count(*) AS num_trips,
    count(typical.temperature - actual.temperature) AS compared_trips,
    avg(abs(typical.temperature - actual.temperature)) AS mean_temperature_error
FROM trips_with_weather actual
LEFT JOIN archived_profile typical USING (pickup_hour, pickup_day_of_week)
GROUP BY ALL
