WITH moments AS (
    SELECT
        pickup_month, count(*) AS num_trips,
        avg(fare_amount) AS fare, avg(distance_km) AS km, avg(trip_duration_minutes) AS minutes,
        var_pop(distance_km) AS km_km,
        var_pop(trip_duration_minutes) AS time_time,
        covar_pop(distance_km, trip_duration_minutes) AS km_time,
        covar_pop(fare_amount, distance_km) AS fare_km,
        covar_pop(fare_amount, trip_duration_minutes) AS fare_time
    FROM valid_trips
    WHERE fare_amount > 0
    GROUP BY ALL
),
rates AS (
    SELECT
        *,
        km_km * time_time - km_time * km_time AS determinant,
        if(determinant > 1e-6 * km_km * time_time, determinant, NULL) AS divisor,
        (fare_km * time_time - fare_time * km_time) / divisor AS per_km,
        (fare_time * km_km - fare_km * km_time) / divisor AS per_minute
    FROM moments
)
SELECT
    pickup_month, num_trips, fare - per_km * km - per_minute * minutes AS base_fare,
    per_km, per_minute, base_fare + 5 * per_km + 15 * per_minute AS standard_fare
FROM rates
