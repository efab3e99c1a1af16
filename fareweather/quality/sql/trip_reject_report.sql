SELECT
    source_file,
    "rule",
    count(*) AS rows_read,
    count(*) FILTER (list_contains(string_split(reasons, ','), "rule")) AS rows_failed,
    count(*) FILTER (split_part(reasons, ',', 1) = "rule") AS rows_failed_first,
    rows_failed / rows_read AS failed_share
FROM (
    SELECT *, unnest(['pickup_time', 'dropoff_time', 'duration', 'distance', 'fare']) AS "rule"
    FROM trip_records
)
GROUP BY source_file, "rule"
