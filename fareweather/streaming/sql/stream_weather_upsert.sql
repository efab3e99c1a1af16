SELECT
    file_path, "timestamp", temperature, humidity, wind_speed, weather_condition,
    weather_description, weather_category, hour_of_day, day_of_week,
    count(*) OVER (PARTITION BY dt) AS num_fetches
FROM fetched_documents
QUALIFY latest_of_time
