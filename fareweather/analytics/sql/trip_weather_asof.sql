WITH known AS (SELECT * FROM observations WHERE archived AND latest_of_time),
matched AS (
    SELECT
        valid_trips.*,
        if("timestamp" + INTERVAL 3 HOUR >= pickup_datetime, "timestamp", NULL) AS observed_at
    FROM valid_trips ASOF LEFT JOIN known ON pickup_datetime >= "timestamp"
)
SELECT
    pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount,
    tip_amount, observed_at,
    epoch(pickup_datetime - observed_at) / 60 AS age_minutes,
    temperature, wind_speed, weather_category
FROM matched LEFT JOIN known ON "timestamp" = observed_at
