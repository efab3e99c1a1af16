SELECT
    "timestamp", temperature, humidity, wind_speed, weather_condition, weather_description,
    storm_aware_category AS weather_category, hour_of_day, day_of_week
FROM fetched_documents
