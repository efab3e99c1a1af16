SELECT
    distance_bucket,
    count(*) AS num_trips,
    count(*) FILTER (tip_percentage > 0) AS tipped_trips,
    avg(tip_amount) AS avg_tip_amount,
    avg(tip_percentage) AS avg_tip_percentage,
    avg(fare_amount) AS avg_fare_amount
FROM valid_trips
GROUP BY ALL
