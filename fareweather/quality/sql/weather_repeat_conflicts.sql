SELECT
    "timestamp" AS observed_at,
    count(*) AS num_documents,
    count(DISTINCT (temperature, humidity, wind_speed, weather_condition, weather_description))
        AS num_readings,
    count(DISTINCT weather_condition) AS num_conditions,
    min(temperature) AS min_temperature,
    max(temperature) AS max_temperature,
    max(file_path) AS latest_file
FROM fetched
GROUP BY "timestamp"
HAVING num_readings > 1
