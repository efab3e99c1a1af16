SELECT
    hour_start,
    count("timestamp") AS num_documents,
    count(DISTINCT "timestamp") AS distinct_times,
    CASE WHEN year(hour_start) NOT IN (2022, 2023) THEN 'outside'
        WHEN num_documents = 0 THEN 'missing'
        WHEN num_documents = 1 THEN 'single'
        ELSE 'repeated' END AS status
FROM feed_hours FULL JOIN fetched USING (hour_start)
GROUP BY hour_start
