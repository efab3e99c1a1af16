WITH uncovered AS (
    SELECT
        hour_start,
        count("timestamp") AS documents,
        epoch(hour_start) - 3600 * row_number() OVER (ORDER BY hour_start) AS stretch
    FROM feed_hours LEFT JOIN fetched USING (hour_start)
    GROUP BY hour_start
    HAVING count(temperature) = 0
)
SELECT
    min(hour_start) AS first_hour,
    max(hour_start) AS last_hour,
    count(*) AS missing_hours,
    sum(documents)::BIGINT AS unusable_documents
FROM uncovered
GROUP BY stretch
