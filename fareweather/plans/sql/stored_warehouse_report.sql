WITH editions AS (
    SELECT 'first' AS edition, * FROM valid_trips
    UNION ALL
    SELECT 'reissued', * FROM latest_valid_trips
),
hours AS (
    SELECT hour_start, temperature, weather_category AS observed_category
    FROM fetched
    QUALIFY row_number() OVER (
        PARTITION BY hour_start ORDER BY "timestamp" DESC, file_path DESC) = 1
)
SELECT
    edition, pickup_month, coalesce(observed_category, 'Unknown') AS weather_category,
    count(*) AS num_trips,
    avg(trip_duration_minutes) AS avg_trip_duration,
    avg(fare_amount) AS avg_fare_amount,
    avg(temperature) AS avg_temperature,
    avg(tip_percentage) AS avg_tip_percentage
FROM editions LEFT JOIN hours USING (hour_start)
GROUP BY ALL
