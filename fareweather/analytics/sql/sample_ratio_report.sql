SELECT
    pickup_datetime::DATE AS pickup_date,
    count(*) AS original_trips,
    count(*) FILTER (sampled) AS sampled_trips,
    100 * sampled_trips / original_trips AS sampled_percent,
    avg(fare_amount) AS original_avg_fare,
    avg(fare_amount) FILTER (sampled) AS sampled_avg_fare
FROM quarter_facts
GROUP BY 1
