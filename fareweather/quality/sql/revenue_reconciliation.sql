WITH judged AS (
    SELECT
        pickup_month, fare_amount,
        row_number() OVER (
            PARTITION BY vendorid, pickup_datetime, dropoff_datetime, pickup_location_id,
                dropoff_location_id, trip_distance, fare_amount
        ) > 1 AS resent,
        EXISTS (
            FROM trip_records r
            WHERE r.fare_amount < 0 AND r.fare_amount = -t.fare_amount
                AND r.pickup_datetime = t.pickup_datetime
                AND r.dropoff_datetime = t.dropoff_datetime
                AND r.trip_distance = t.trip_distance
                AND r.vendorid IS NOT DISTINCT FROM t.vendorid
                AND r.pickup_location_id IS NOT DISTINCT FROM t.pickup_location_id
                AND r.dropoff_location_id IS NOT DISTINCT FROM t.dropoff_location_id
        ) AS refunded
    FROM valid_trips t
)
SELECT
    pickup_month,
    count(*) AS loaded_trips,
    sum(fare_amount) AS loaded_fare,
    count(*) FILTER (resent) AS resent_trips,
    sum(if(resent, fare_amount, 0)) AS resent_fare,
    count(*) FILTER (refunded AND NOT resent) AS refunded_trips,
    sum(if(refunded AND NOT resent, fare_amount, 0)) AS refunded_fare,
    count(*) FILTER (NOT refunded AND NOT resent) AS net_trips,
    sum(if(refunded OR resent, 0, fare_amount)) AS net_fare
FROM judged
GROUP BY ALL
