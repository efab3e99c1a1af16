SELECT
    coalesce(distance_bucket, 'all') AS distance_bucket,
    count(*) AS num_trips,
    avg(trip_duration_minutes) AS avg_minutes,
    quantile_cont(trip_duration_minutes, 0.25) AS p25,
    quantile_cont(trip_duration_minutes, 0.50) AS p50,
    quantile_cont(trip_duration_minutes, 0.75) AS p75,
    quantile_cont(trip_duration_minutes, 0.95) AS p95,
    quantile_cont(trip_duration_minutes, 0.99) AS p99
FROM valid_trips
GROUP BY ROLLUP (valid_trips.distance_bucket)
HAVING count(*) > 0
