SELECT
    pickup_hour,
    count(*) AS num_trips,
    count(customer_category) AS premium_trips,
    count(customer_category) / count(*) AS premium_share,
    count(DISTINCT (c.passenger_count, c.pickup_location_id))
        FILTER (customer_category IS NOT NULL) AS premium_customers,
    sum(if(customer_category IS NULL, 0, spent)) AS premium_spent
FROM valid_trips t
LEFT JOIN customer_mart c
    ON customer_category = 'High Value Customer'
    AND c.passenger_count = t.passenger_count
    AND c.pickup_location_id IS NOT DISTINCT FROM t.pickup_location_id
GROUP BY pickup_hour
