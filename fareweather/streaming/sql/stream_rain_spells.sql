WITH wet AS (
    SELECT *, epoch("timestamp" - lag("timestamp") OVER (ORDER BY "timestamp")) AS pause
    FROM fetched
    WHERE weather_condition IN ('Rain', 'Drizzle', 'Thunderstorm')
)
SELECT
    min("timestamp") AS first_seen,
    max("timestamp") AS last_seen,
    count(DISTINCT "timestamp") AS num_observations,
    max(wind_speed) AS max_wind_speed,
    bool_or(weather_condition = 'Thunderstorm') AS has_thunder
FROM (SELECT *, sum(if(pause > 7200, 1, 0)) OVER (ORDER BY "timestamp") AS spell FROM wet)
GROUP BY spell
