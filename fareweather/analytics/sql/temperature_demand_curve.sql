WITH repaired AS (
    SELECT * REPLACE (if(temperature > 60, temperature - 273.15, temperature) AS temperature)
    FROM observed_demand
),
dry AS (
    SELECT *, avg(trips) OVER (PARTITION BY month_and_slot) AS expected
    FROM repaired
    WHERE weather_category IN ('Clear', 'Other') AND abs(temperature) <= 60
)
SELECT
    5 * floor(temperature / 5) AS band_start,
    count(*) AS num_hours,
    sum(trips)::BIGINT AS num_trips,
    sum(expected) AS expected_trips,
    sum(trips) / nullif(sum(expected), 0) AS lift
FROM dry
GROUP BY ALL
