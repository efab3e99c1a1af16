WITH editions AS (
    SELECT
        reissued, source_file, pickup_datetime, dropoff_datetime, pickup_location_id,
        dropoff_location_id, passengers_entered, trip_distance, payment_code, fare_amount,
        tip_amount
    FROM measured_editions
    WHERE source_file IN (SELECT source_file FROM taxi_reissues)
),
in_both AS (
    SELECT * EXCLUDE (reissued) FROM editions WHERE reissued
    INTERSECT ALL
    SELECT * EXCLUDE (reissued) FROM editions WHERE NOT reissued
)
SELECT
    source_file,
    count(*) FILTER (NOT reissued) AS old_rows,
    count(*) FILTER (reissued) AS new_rows,
    coalesce(any_value(kept), 0) AS unchanged_rows,
    old_rows - unchanged_rows AS removed_rows,
    new_rows - unchanged_rows AS added_rows,
    coalesce(sum(fare_amount) FILTER (NOT reissued), 0) AS old_fare_total,
    coalesce(sum(fare_amount) FILTER (reissued), 0) AS new_fare_total
FROM editions
LEFT JOIN (SELECT source_file, count(*) AS kept FROM in_both GROUP BY ALL) USING (source_file)
GROUP BY source_file
