WITH own AS (
    SELECT
        hour_start, temperature, wind_speed, weather_condition,
        count(temperature) OVER up > 0 AND count(temperature) OVER down > 0 AS temperature_known,
        count(wind_speed) OVER up > 0 AND count(wind_speed) OVER down > 0 AS wind_known
    FROM feed_hours LEFT JOIN (FROM fetched WHERE latest_of_hour) USING (hour_start)
    WINDOW up AS (ORDER BY hour_start), down AS (ORDER BY hour_start DESC)
)
SELECT
    hour_start,
    if(temperature_known, fill(temperature) OVER up, NULL) AS temperature,
    if(wind_known, fill(wind_speed) OVER up, NULL) AS wind_speed,
    last_value(weather_condition IGNORE NULLS) OVER up AS weather_condition,
    temperature_known AND own.temperature IS NULL AS temperature_filled
FROM own
WINDOW up AS (ORDER BY hour_start)
