WITH usable AS (
    SELECT *, count(*) OVER (PARTITION BY hour_of_day, day_of_week, weather_category) AS frequency
    FROM fetched
    WHERE latest_of_time AND temperature IS NOT NULL
)
SELECT
    hour_of_day, day_of_week,
    count(*) AS num_observations,
    avg(temperature) AS avg_temperature,
    avg(humidity) AS avg_humidity,
    avg(wind_speed) AS avg_wind_speed,
    min(weather_condition) AS weather_condition,
    min(weather_category) AS weather_category,
    first(weather_category ORDER BY frequency DESC, weather_category) AS usual_category
FROM usable
GROUP BY hour_of_day, day_of_week
