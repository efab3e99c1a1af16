WITH pairs AS (
    SELECT
        rainy.hour_start AS rainy_hour,
        dry.hour_start,
        1 / count(*) OVER (PARTITION BY rainy.hour_start) AS weight
    FROM archived_hours rainy
    JOIN archived_hours dry
        ON strftime(dry.hour_start, '%Y-%m %H') = strftime(rainy.hour_start, '%Y-%m %H')
    WHERE rainy.weather_category = 'Rainy' AND dry.weather_category IN ('Clear', 'Other')
)
SELECT
    pickup_location_id,
    count(*) FILTER (hour_start IN (SELECT rainy_hour FROM pairs)) AS rainy_trips,
    coalesce(sum(weight), 0) AS expected_trips,
    rainy_trips / nullif(expected_trips, 0) AS lift
FROM valid_trips
LEFT JOIN (SELECT hour_start, sum(weight) AS weight FROM pairs GROUP BY ALL) USING (hour_start)
GROUP BY pickup_location_id
