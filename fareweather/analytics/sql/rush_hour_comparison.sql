SELECT
    pickup_location_id,
    count(*) FILTER (pickup_hour < 12) AS morning_trips,
    count(*) FILTER (pickup_hour > 12) AS evening_trips,
    evening_trips / nullif(morning_trips, 0) AS evening_ratio,
    60 * sum(distance_km) FILTER (pickup_hour < 12)
        / sum(trip_duration_minutes) FILTER (pickup_hour < 12) AS morning_speed_kmh,
    60 * sum(distance_km) FILTER (pickup_hour > 12)
        / sum(trip_duration_minutes) FILTER (pickup_hour > 12) AS evening_speed_kmh
FROM valid_trips
WHERE isodow(pickup_datetime) <= 5 AND pickup_hour IN (7, 8, 9, 17, 18, 19)
GROUP BY pickup_location_id
