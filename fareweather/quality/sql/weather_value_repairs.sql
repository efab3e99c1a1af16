WITH conditions AS (
    SELECT unnest(['Clear', 'Clouds', 'Drizzle', 'Fog', 'Mist', 'Rain', 'Snow', 'Thunderstorm'])
        AS listed
)
SELECT
    file_path,
    "timestamp" AS observed_at,
    concat_ws(',',
        if(abs(temperature) > 60, 'temperature', NULL),
        if(humidity NOT BETWEEN 0 AND 100, 'humidity', NULL),
        if(wind_speed NOT BETWEEN 0 AND 75, 'wind_speed', NULL),
        if(weather_condition IS DISTINCT FROM listed, 'weather_condition', NULL)
    ) AS faults,
    temperature,
    CASE WHEN abs(temperature) <= 60 THEN temperature
        WHEN abs(temperature - 273.15) <= 60 THEN temperature - 273.15 END AS repaired_temperature,
    humidity,
    wind_speed,
    weather_condition,
    listed AS repaired_condition
FROM fetched_documents
LEFT JOIN conditions ON lower(trim(weather_condition)) = lower(listed)
WHERE faults != ''
