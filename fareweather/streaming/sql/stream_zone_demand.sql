WITH windowed AS (
    SELECT
        *,
        time_bucket(INTERVAL 30 MINUTE, pickup_datetime) - to_minutes(unnest([0, 30]))
            AS window_start
    FROM valid_trips
)
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    pickup_location_id,
    count(*) AS num_trips,
    sum(fare_amount) AS fare_total
FROM windowed
GROUP BY window_start, pickup_location_id
