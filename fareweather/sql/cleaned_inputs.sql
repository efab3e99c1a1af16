-- The relations that every job's statement may use.
WITH trip_editions AS (
    SELECT false AS reissued, * FROM taxi_trips
    UNION ALL BY NAME
    SELECT true AS reissued, * FROM taxi_reissues
),
measured_editions AS (
    SELECT
        reissued, source_file, vendorid, trip_distance, fare_amount, tip_amount,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        pulocationid AS pickup_location_id,
        dolocationid AS dropoff_location_id,
        t.passenger_count AS passengers_entered,
        try_cast(trunc(t.passenger_count) AS INTEGER) AS passenger_count,
        t.payment_type AS payment_code,
        payment_type_desc AS payment_type,
        (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60
            AS trip_duration_minutes,
        trip_distance / 0.621371 AS distance_km,
        CASE WHEN distance_km <= 2 THEN '0-2 km' WHEN distance_km <= 5 THEN '2-5 km'
            ELSE '>5 km' END AS distance_bucket,
        CASE WHEN fare_amount = 0 THEN 0 ELSE tip_amount / fare_amount * 100 END AS tip_percentage,
        fare_amount + coalesce(tip_amount, 0) AS spent,
        hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
        (dayofweek(tpep_pickup_datetime) + 1)::INTEGER AS pickup_day_of_week,
        date_trunc('hour', tpep_pickup_datetime) AS hour_start,
        tpep_pickup_datetime::DATE AS pickup_date,
        strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
        try_cast(regexp_extract(source_file, '(\d{4}-\d\d)\.parquet$', 1) || '-01' AS DATE)
            AS file_month,
        concat_ws(',',
            if(tpep_pickup_datetime IS NULL, 'pickup_time', NULL),
            if(tpep_dropoff_datetime IS NULL, 'dropoff_time', NULL),
            if(trip_duration_minutes > 0 AND trip_duration_minutes < 300, NULL, 'duration'),
            if(distance_km > 0 AND distance_km < 100, NULL, 'distance'),
            if(fare_amount >= 0 AND fare_amount < 500, NULL, 'fare')
        ) AS reasons
    FROM trip_editions t
    LEFT JOIN payment_types ON t.payment_type = payment_type_id
),
trip_records AS (SELECT * FROM measured_editions WHERE NOT reissued),
valid_trips AS (SELECT * FROM trip_records WHERE reasons = ''),
latest_valid_trips AS (
    SELECT * FROM measured_editions
    WHERE reasons = '' AND (reissued OR source_file NOT IN (SELECT source_file FROM taxi_reissues))
),
facts AS (
    SELECT
        pickup_datetime, dropoff_datetime, trip_duration_minutes, distance_km, distance_bucket,
        fare_amount, tip_amount, tip_percentage, payment_type, pickup_hour, pickup_day_of_week,
        passenger_count, pickup_location_id, dropoff_location_id
    FROM valid_trips
),
quarter_facts AS (
    SELECT *, ntile(1000) OVER (
        PARTITION BY pickup_hour, pickup_day_of_week
        ORDER BY pickup_datetime, dropoff_datetime, distance_km, fare_amount,
            tip_amount NULLS FIRST, payment_type NULLS FIRST, passenger_count NULLS FIRST,
            pickup_location_id NULLS FIRST, dropoff_location_id NULLS FIRST
    ) <= 3 AS sampled
    FROM facts
    WHERE pickup_datetime >= '2022-01-01' AND pickup_datetime < '2022-04-01'
),
customer_totals AS (
    SELECT
        passenger_count, pickup_location_id, count(*) AS num_trips,
        round(sum(spent), 8)::DECIMAL(24, 8) AS total,
        round(avg(tip_percentage), 8)::DECIMAL(24, 8) AS tipping
    FROM valid_trips
    WHERE passenger_count > 0 AND tip_amount IS NOT NULL
    GROUP BY ALL
),
customer_mart AS (
    SELECT
        passenger_count, pickup_location_id, num_trips,
        round(total, 2)::DECIMAL(18, 2) AS total_spent,
        round(tipping, 2)::DECIMAL(10, 2) AS avg_tip_percentage,
        if(num_trips >= 5 AND total >= 100 AND tipping >= 12,
            'High Value Customer', 'Regular Customer') AS customer_category
    FROM customer_totals
    WHERE num_trips >= 2 AND total >= 50 AND tipping >= 10
),
parsed_files AS (SELECT *, if(json_valid(body), body, NULL) AS doc FROM weather_files),
typed_files AS (
    SELECT
        *,
        if(json_type(doc, '$.dt') LIKE '%BIGINT', try_cast(doc ->> '$.dt' AS BIGINT), NULL) AS dt,
        if(json_type(doc, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(doc ->> '$.main.temp' AS DOUBLE), NULL) AS temperature,
        if(json_type(doc, '$.main.humidity') LIKE '%BIGINT',
            try_cast(doc ->> '$.main.humidity' AS INTEGER), NULL) AS humidity,
        if(json_type(doc, '$.wind.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(doc ->> '$.wind.speed' AS DOUBLE), NULL) AS wind_speed,
        if(json_type(doc, '$.weather[0].main') = 'VARCHAR',
            doc ->> '$.weather[0].main', NULL) AS weather_condition,
        if(json_type(doc, '$.weather[0].description') = 'VARCHAR',
            doc ->> '$.weather[0].description', NULL) AS weather_description
    FROM parsed_files
),
readings AS (
    SELECT
        false AS archived, file_path, dt, temperature, humidity, wind_speed,
        weather_condition, weather_description
    FROM typed_files
    UNION ALL
    SELECT
        true, file_path, dt, o.main.temp, o.main.humidity, o.wind.speed,
        o.weather[1].main, o.weather[1].description
    FROM weather_obs o
),
documents AS (
    SELECT
        archived, file_path, dt, try(make_timestamp(dt * 1000000)) AS "timestamp",
        temperature, humidity, wind_speed, weather_condition, weather_description,
        CASE WHEN weather_condition = 'Clear' THEN 'Clear'
            WHEN weather_condition IN ('Rain', 'Drizzle', 'Thunderstorm') THEN 'Rainy'
            WHEN weather_condition = 'Snow' THEN 'Snowy' ELSE 'Other' END AS weather_category,
        CASE weather_condition WHEN 'Clear' THEN 'Clear' WHEN 'Rain' THEN 'Rainy'
            WHEN 'Thunderstorm' THEN 'Stormy' ELSE 'Other' END AS storm_aware_category,
        hour("timestamp")::INTEGER AS hour_of_day,
        (dayofweek("timestamp") + 1)::INTEGER AS day_of_week,
        date_trunc('hour', "timestamp") AS hour_start,
        file_path = max(file_path) OVER (PARTITION BY archived, dt) AS latest_of_time,
        file_path = max(file_path) OVER (PARTITION BY archived, hour_start) AS latest_of_hour
    FROM readings
    WHERE dt IS NOT NULL
),
observations AS (SELECT * FROM documents WHERE "timestamp" IS NOT NULL),
fetched_documents AS (SELECT * FROM documents WHERE NOT archived),
fetched AS (SELECT * FROM observations WHERE NOT archived),
archived_hours AS (
    SELECT
        hour_start, "timestamp" AS observed_at, temperature, humidity, wind_speed,
        weather_condition, weather_category
    FROM observations
    WHERE archived AND latest_of_hour
),
archived_profile AS (
    SELECT
        hour_of_day AS pickup_hour, day_of_week AS pickup_day_of_week,
        avg(temperature) AS temperature, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed,
        min(weather_condition) AS weather_condition, min(weather_category) AS weather_category
    FROM observations
    WHERE archived AND latest_of_time AND temperature IS NOT NULL
    GROUP BY ALL
),
trips_with_weather AS (SELECT * FROM valid_trips LEFT JOIN archived_hours USING (hour_start)),
observed_demand AS (
    SELECT
        hour_start, temperature, weather_category, count(pickup_datetime) AS trips,
        strftime(hour_start, '%Y-%m %H ') || (isodow(hour_start) > 5) AS month_and_slot
    FROM archived_hours
    LEFT JOIN valid_trips USING (hour_start)
    WHERE year(hour_start) IN (2022, 2023)
    GROUP BY ALL
),
feed_hours AS (
    SELECT range AS hour_start
    FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 HOUR)
)
