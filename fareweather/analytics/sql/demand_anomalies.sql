WITH counts AS (
    SELECT hour_start, count(spent) AS num_trips
    FROM feed_hours LEFT JOIN valid_trips USING (hour_start)
    GROUP BY ALL
),
judged AS (
    SELECT own.hour_start, own.num_trips, median(earlier.num_trips) AS expected_trips
    FROM (SELECT *, hour_start - to_weeks(unnest(range(1, 9))::INTEGER) AS peer FROM counts) own
    JOIN counts earlier ON earlier.hour_start = peer
    WHERE own.hour_start >= '2022-02-26'
    GROUP BY ALL
)
SELECT judged.*, if(num_trips > expected_trips, 'high', 'low') AS direction, weather_condition
FROM judged LEFT JOIN archived_hours USING (hour_start)
WHERE pow(num_trips - expected_trips, 2) > 9 * (expected_trips + 1)
    AND abs(num_trips - expected_trips) > expected_trips / 2
