WITH ends AS (
    SELECT pickup_location_id AS location_id, pickup_hour AS hour_of_day, true AS leaves
    FROM valid_trips
    UNION ALL
    SELECT dropoff_location_id, hour(dropoff_datetime)::INTEGER, false FROM valid_trips
),
counted AS (
    SELECT
        location_id, hour_of_day,
        count(*) FILTER (leaves) AS pickups, count(*) FILTER (NOT leaves) AS dropoffs
    FROM ends
    GROUP BY ALL
)
SELECT
    *,
    dropoffs - pickups AS net_inflow,
    (sum(dropoffs - pickups) OVER (PARTITION BY location_id ORDER BY hour_of_day))::BIGINT
        AS surplus_since_midnight
FROM counted
