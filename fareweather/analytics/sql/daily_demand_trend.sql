WITH counts AS (
    SELECT coalesce(district, 'Unknown') AS district, pickup_date, count(*) AS trips
    FROM valid_trips LEFT JOIN taxi_zones ON location_id = pickup_location_id
    WHERE year(pickup_date) IN (2022, 2023)
    GROUP BY ALL
),
calendar AS (
    SELECT district, DATE '2022-01-01' + unnest(range(730))::INTEGER AS pickup_date
    FROM (SELECT DISTINCT district FROM counts)
)
SELECT
    district, pickup_date,
    coalesce(trips, 0) AS num_trips,
    avg(num_trips) OVER (by_day ROWS 6 PRECEDING) AS avg_7_days,
    num_trips / lag(trips, 7) OVER by_day AS week_ratio,
    sum(num_trips) OVER (PARTITION BY district, year(pickup_date) ORDER BY pickup_date)::BIGINT
        AS year_to_date
FROM calendar LEFT JOIN counts USING (district, pickup_date)
WINDOW by_day AS (PARTITION BY district ORDER BY pickup_date)
