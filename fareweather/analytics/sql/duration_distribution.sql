WITH bins AS (
    SELECT range::INTEGER AS bin_start, count(trip_duration_minutes) AS num_trips
    FROM range(0, 300, 5)
    LEFT JOIN valid_trips ON range <= trip_duration_minutes AND trip_duration_minutes < range + 5
    GROUP BY ALL
)
SELECT
    *,
    num_trips / nullif(sum(num_trips) OVER (), 0) AS trip_share,
    sum(num_trips) OVER (ORDER BY bin_start) / nullif(sum(num_trips) OVER (), 0) AS cumulative_share
FROM bins
