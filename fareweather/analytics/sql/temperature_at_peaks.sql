SELECT
    pickup_month, pickup_hour,
    count(*) AS num_trips,
    rank() OVER (PARTITION BY pickup_month ORDER BY count(*) DESC)::INTEGER AS trips_rank,
    count(temperature) AS trips_with_temperature,
    avg(temperature) AS avg_temperature
FROM trips_with_weather
GROUP BY pickup_month, pickup_hour
