SELECT
    coalesce(weather_category, 'Unknown') AS weather_category,
    payment_type,
    count(*) AS num_trips,
    avg((tip_percentage > 0)::INTEGER) AS tipped_share,
    avg(tip_percentage) AS avg_tip_percentage,
    stddev_samp(tip_percentage) AS stddev_tip_percentage
FROM trips_with_weather
WHERE tip_percentage IS NOT NULL
GROUP BY ALL
