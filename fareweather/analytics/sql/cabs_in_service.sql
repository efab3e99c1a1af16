WITH rides AS (
    SELECT
        date_trunc('second', pickup_datetime) AS began,
        date_trunc('second', dropoff_datetime) AS ended,
        unnest(range(hour_start, ended, INTERVAL 1 HOUR)) AS touched_hour
    FROM valid_trips
),
pieces AS (
    SELECT
        touched_hour AS hour_start,
        greatest(began, touched_hour) AS began,
        least(ended, touched_hour + INTERVAL 1 HOUR) AS ended
    FROM rides
),
-- The peak is reached at some piece's start.
loads AS (
    SELECT hour_start, count(*) AS under_way
    FROM (SELECT DISTINCT hour_start, began AS instant FROM pieces)
    JOIN pieces USING (hour_start)
    WHERE began <= instant AND instant < ended
    GROUP BY hour_start, instant
)
SELECT
    hour_start,
    count(*) AS active_trips,
    sum(epoch(ended - began)) / 60 AS occupied_minutes,
    peak_trips,
    coalesce(weather_category, 'Unknown') AS weather_category
FROM pieces
JOIN (SELECT hour_start, max(under_way) AS peak_trips FROM loads GROUP BY ALL) USING (hour_start)
LEFT JOIN archived_hours USING (hour_start)
GROUP BY ALL
