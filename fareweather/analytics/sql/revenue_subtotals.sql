WITH labelled AS (
    SELECT
        pickup_month, pickup_location_id, spent,
        coalesce(district, 'Unknown') AS district,
        coalesce(weather_category, 'Unknown') AS weather_category
    FROM trips_with_weather LEFT JOIN taxi_zones ON location_id = pickup_location_id
)
SELECT
    pickup_month, district, weather_category,
    count(*) AS num_trips,
    sum(spent) AS total_spent,
    count(DISTINCT pickup_location_id) AS active_zones
FROM labelled
GROUP BY CUBE (pickup_month, district, weather_category)
HAVING count(*) > 0
