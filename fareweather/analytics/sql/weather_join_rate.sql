SELECT
    pickup_month,
    count(*) AS num_trips,
    count(typical.weather_category) AS profile_matches,
    count(observed_at) AS hour_matches,
    100 * profile_matches / num_trips AS profile_percent,
    100 * hour_matches / num_trips AS hour_percent
FROM trips_with_weather
LEFT JOIN archived_profile typical USING (pickup_hour, pickup_day_of_week)
GROUP BY pickup_month
