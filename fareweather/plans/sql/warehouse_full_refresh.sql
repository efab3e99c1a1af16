WITH dimension AS (SELECT * FROM fetched_documents WHERE latest_of_time),
typical AS (
    SELECT
        hour_of_day AS pickup_hour, day_of_week AS pickup_day_of_week,
        min(weather_category) AS weather_category
    FROM dimension
    WHERE temperature IS NOT NULL
    GROUP BY ALL
),
hourly_mart AS (
    SELECT DISTINCT pickup_hour, weather_category
    FROM facts LEFT JOIN typical USING (pickup_hour, pickup_day_of_week)
)
SELECT 'fact_taxi_trips' AS table_name, count(*) AS row_count FROM facts
UNION ALL SELECT 'source_fact_taxi_trips', count(*) FROM facts
UNION ALL SELECT 'trip_enriched', count(*) FROM facts
UNION ALL SELECT 'dim_weather', count(*) FROM dimension
UNION ALL SELECT 'source_dim_weather', count(*) FROM dimension
UNION ALL SELECT 'trip_summary_per_hour', count(*) FROM hourly_mart
UNION ALL SELECT 'high_value_customers', count(*) FROM customer_mart
