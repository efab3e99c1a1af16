WITH numbered AS (
    SELECT
        pickup_month, fare_amount,
        (vendorid, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
            trip_distance) AS ride,
        row_number() OVER (PARTITION BY ride, fare_amount) AS turn
    FROM trip_records
    WHERE reasons = '' OR fare_amount < 0
)
SELECT
    refund.pickup_month,
    count(*) AS refunds,
    count(charge.turn) AS matched_refunds,
    count(*) - count(charge.turn) AS unmatched_refunds,
    coalesce(sum(charge.fare_amount), 0) AS overstated_fare
FROM numbered refund
LEFT JOIN numbered charge
    ON charge.ride IS NOT DISTINCT FROM refund.ride
    AND charge.fare_amount = -refund.fare_amount
    AND charge.turn = refund.turn
WHERE refund.fare_amount < 0
GROUP BY ALL
