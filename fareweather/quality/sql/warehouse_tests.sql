WITH trip_failures AS (
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (passenger_count IS NULL) AS passengers_filled,
        count(*) FILTER (tip_amount < 0) AS tip_not_negative,
        count(*) FILTER (payment_type IS NULL) AS payment_listed,
        count(*) FILTER (origin.location_id IS NULL) AS pickup_zone_listed,
        count(*) FILTER (destination.location_id IS NULL) AS dropoff_zone_listed
    FROM valid_trips
    LEFT JOIN taxi_zones origin ON origin.location_id = pickup_location_id
    LEFT JOIN taxi_zones destination ON destination.location_id = dropoff_location_id
),
weather_failures AS (
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (dt IS NULL) AS time_filled,
        count(*) FILTER (sharing > 1) AS time_unique,
        count(*) FILTER (o.main.temp IS NULL) AS temperature_filled,
        count(*) FILTER (length(o.weather[1].description) > 100) AS description_fits
    FROM (SELECT *, count(dt) OVER (PARTITION BY dt) AS sharing FROM weather_obs) o
),
results AS (
    FROM trip_failures UNPIVOT (rows_failed FOR test_name IN (COLUMNS(* EXCLUDE (rows_checked))))
    UNION ALL
    FROM weather_failures UNPIVOT (rows_failed FOR test_name IN (COLUMNS(* EXCLUDE (rows_checked))))
)
SELECT test_name, rows_checked, rows_failed, rows_failed = 0 AS passed FROM results
