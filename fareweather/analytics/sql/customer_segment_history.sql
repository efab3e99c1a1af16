WITH monthly AS (
    SELECT
        passenger_count, pickup_location_id,
        date_trunc('month', pickup_datetime)::DATE AS trip_month,
        count(*) AS trips,
        round(sum(spent), 8) AS total,
        round(avg(tip_percentage), 8) AS tipping,
        CASE WHEN trips >= 5 AND total >= 100 AND tipping >= 12 THEN 'High Value Customer'
            WHEN trips >= 2 AND total >= 50 AND tipping >= 10 THEN 'Regular Customer'
        END AS customer_category
    FROM valid_trips
    WHERE passenger_count > 0 AND tip_amount IS NOT NULL
    GROUP BY 1, 2, 3
),
compared AS (
    SELECT
        *,
        lag(customer_category) OVER history = customer_category
            AND lag(trip_month) OVER history + INTERVAL 1 MONTH = trip_month AS continues
    FROM monthly
    WINDOW history AS (PARTITION BY passenger_count, pickup_location_id ORDER BY trip_month)
),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER history AS stretch
    FROM compared
    WINDOW history AS (PARTITION BY passenger_count, pickup_location_id ORDER BY trip_month)
)
SELECT
    passenger_count, pickup_location_id,
    min(trip_month) AS first_month,
    max(trip_month) AS last_month,
    customer_category,
    sum(trips)::BIGINT AS num_trips
FROM numbered
WHERE customer_category IS NOT NULL
GROUP BY passenger_count, pickup_location_id, customer_category, stretch
