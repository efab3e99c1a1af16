SELECT
    hour_start,
    count(*) AS num_trips,
    avg(trip_duration_minutes) AS avg_trip_duration,
    temperature, wind_speed,
    coalesce(weather_category, 'Unknown') AS weather_category
FROM valid_trips LEFT JOIN (FROM fetched WHERE latest_of_hour) USING (hour_start)
GROUP BY ALL
