WITH delays AS (
    SELECT
        pickup_month, date_diff('month', pickup_date, file_month)::INTEGER AS months_late,
        count(*) AS num_trips, sum(fare_amount) AS fare_total
    FROM valid_trips
    GROUP BY ALL
)
SELECT
    *,
    sum(num_trips) OVER (PARTITION BY pickup_month ORDER BY months_late NULLS LAST)
        / sum(num_trips) OVER (PARTITION BY pickup_month) AS arrived_share
FROM delays
