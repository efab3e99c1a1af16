SELECT
    weather_condition,
    storm_aware_category AS hourly_category,
    weather_category AS batch_category,
    storm_aware_category != weather_category AS differs,
    count(*) AS num_documents,
    count(DISTINCT dt) AS distinct_times
FROM fetched_documents
GROUP BY ALL
