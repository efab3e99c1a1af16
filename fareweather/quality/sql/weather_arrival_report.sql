WITH arrivals AS (
    SELECT
        *,
        floor(epoch(landed_at))::BIGINT - dt AS delay,
        strftime(try(make_timestamp(dt * 1000000)), '%Y%m%d_%H%M%S.json') AS expected_ending
    FROM typed_files
)
SELECT
    landed_at::DATE AS landing_date,
    count(*) AS num_files,
    coalesce(sum(strlen(body)), 0)::BIGINT AS total_bytes,
    count(dt) AS num_documents,
    count(*) FILTER (delay > 3600) AS over_one_hour,
    count(*) FILTER (delay > 86400) AS over_one_day,
    max(delay) AS max_delay_seconds,
    count(dt) FILTER (ends_with(file_path, expected_ending) IS NOT TRUE) AS misnamed
FROM arrivals
GROUP BY ALL
