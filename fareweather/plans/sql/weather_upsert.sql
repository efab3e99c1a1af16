WITH candidates AS (
    SELECT *, (temperature, humidity, wind_speed, weather_condition, weather_description) AS reading
    FROM documents
    WHERE latest_of_time
)
SELECT
    "timestamp", temperature, humidity, wind_speed, weather_condition, weather_description,
    weather_category, hour_of_day, day_of_week,
    CASE WHEN archived THEN 'kept'
        WHEN count(*) OVER same_time = 1 THEN 'inserted'
        WHEN count(DISTINCT reading) OVER same_time = 1 THEN 'unchanged'
        ELSE 'updated' END AS "action"
FROM candidates
WINDOW same_time AS (PARTITION BY dt)
QUALIFY NOT archived OR count(*) OVER same_time = 1
