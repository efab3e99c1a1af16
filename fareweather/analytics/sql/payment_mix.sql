SELECT
    pickup_month, payment_code, payment_type,
    count(*) AS num_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS trip_share,
    sum(fare_amount) AS fare_total,
    sum(coalesce(tip_amount, 0)) AS tip_total
FROM valid_trips
GROUP BY pickup_month, payment_code, payment_type
