SELECT
    weather_category,
    CASE WHEN wind_speed < 5 THEN 'light' WHEN wind_speed < 10 THEN 'moderate'
        WHEN wind_speed >= 10 THEN 'strong' ELSE 'unknown' END AS wind_band,
    count(DISTINCT hour_start) AS num_hours,
    count(spent) AS num_trips,
    num_trips / num_hours AS trips_per_hour,
    avg(trip_duration_minutes) AS avg_trip_duration,
    60 * sum(distance_km) / sum(trip_duration_minutes) AS speed_kmh
FROM archived_hours LEFT JOIN valid_trips USING (hour_start)
WHERE year(hour_start) IN (2022, 2023)
GROUP BY 1, 2
