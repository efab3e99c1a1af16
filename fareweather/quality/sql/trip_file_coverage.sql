WITH delivered AS (
    SELECT file_month, count(DISTINCT source_file) AS files, count(*) AS records
    FROM trip_records
    GROUP BY ALL
),
expected_days AS (
    SELECT DISTINCT
        date_trunc('month', hour_start)::DATE AS file_month, hour_start::DATE AS pickup_date
    FROM feed_hours
),
expected AS (
    SELECT file_month, count(*) FILTER (source_file IS NULL) AS empty_days
    FROM expected_days
    LEFT JOIN trip_records USING (file_month, pickup_date)
    GROUP BY ALL
)
SELECT
    file_month,
    coalesce(files, 0) AS num_files,
    coalesce(records, 0) AS num_rows,
    coalesce(empty_days, 0) AS missing_days,
    CASE WHEN empty_days IS NULL THEN 'outside' WHEN num_files = 0 THEN 'missing'
        WHEN num_files > 1 THEN 'repeated' WHEN missing_days > 0 THEN 'partial'
        ELSE 'complete' END AS status
FROM delivered FULL JOIN expected USING (file_month)
