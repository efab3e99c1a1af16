WITH hourly AS (
    SELECT pickup_hour, count(*) AS num_trips, avg(tip_percentage) AS tipping
    FROM valid_trips
    GROUP BY ALL
)
SELECT
    pickup_hour, num_trips,
    num_trips / (SELECT count(*) FROM valid_trips) AS trip_share,
    tipping AS avg_tip_percentage,
    (SELECT 1 + count(*) FROM hourly WHERE num_trips > own.num_trips)::INTEGER AS trips_rank,
    if(tipping IS NULL, NULL,
        (SELECT 1 + count(*) FROM hourly WHERE round(tipping, 8) > round(own.tipping, 8))
    )::INTEGER AS tip_rank
FROM hourly own
