SELECT
    row_number() OVER (
        ORDER BY total_spent DESC, passenger_count, pickup_location_id NULLS LAST
    )::INTEGER AS spend_rank,
    passenger_count, pickup_location_id, num_trips, total_spent, avg_tip_percentage, zone_name
FROM customer_mart
LEFT JOIN taxi_zones ON location_id = pickup_location_id
QUALIFY spend_rank <= 10
