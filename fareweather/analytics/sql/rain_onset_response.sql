WITH onsets AS (
    SELECT wet.hour_start AS onset
    FROM archived_hours wet
    JOIN archived_hours dry ON dry.hour_start = wet.hour_start - INTERVAL 1 HOUR
    WHERE wet.weather_category = 'Rainy' AND dry.weather_category IN ('Clear', 'Other')
),
usual AS (
    SELECT month_and_slot, avg(trips) AS expected
    FROM observed_demand
    WHERE weather_category IN ('Clear', 'Other')
    GROUP BY ALL
)
SELECT
    date_diff('hour', onset, hour_start)::INTEGER AS hours_from_onset,
    avg((weather_category = 'Rainy')::INTEGER) AS rainy_share,
    count(*) AS num_hours,
    sum(trips)::BIGINT AS num_trips,
    sum(expected) AS expected_trips,
    sum(trips) / nullif(sum(expected), 0) AS lift
FROM observed_demand
JOIN usual USING (month_and_slot)
JOIN onsets ON hour_start BETWEEN onset - INTERVAL 3 HOUR AND onset + INTERVAL 6 HOUR
GROUP BY ALL
