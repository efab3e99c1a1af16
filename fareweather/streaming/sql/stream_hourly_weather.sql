SELECT
    hour_start,
    hour_start + INTERVAL 1 HOUR AS hour_end,
    count(*) AS num_documents,
    avg(temperature) AS avg_temperature,
    avg(humidity) AS avg_humidity,
    avg(wind_speed) AS avg_wind_speed,
    min(weather_category) AS weather_category
FROM fetched
GROUP BY hour_start
