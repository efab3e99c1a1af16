WITH takings AS (
    SELECT
        pickup_location_id, zone_name, district, is_airport,
        count(*) AS num_trips,
        round(sum(spent)::DECIMAL(24, 8), 2)::DECIMAL(18, 2) AS total_spent
    FROM valid_trips LEFT JOIN taxi_zones ON location_id = pickup_location_id
    GROUP BY ALL
)
SELECT
    *,
    (row_number() OVER ranking)::INTEGER AS spend_rank,
    total_spent::DOUBLE / nullif(sum(total_spent) OVER (), 0) AS spend_share,
    (sum(total_spent) OVER ranking)::DOUBLE / nullif(sum(total_spent) OVER (), 0)
        AS cumulative_share
FROM takings
WINDOW ranking AS (ORDER BY total_spent DESC, pickup_location_id NULLS LAST)
