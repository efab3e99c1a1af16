WITH rescued AS (
    SELECT
        file_path,
        if(dt IS NOT NULL, try(make_timestamp(dt * 1000000)), coalesce(
            if(regexp_full_match(doc ->> '$.timestamp', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
                try_strptime(doc ->> '$.timestamp', '%Y-%m-%d %H:%M:%S'), NULL),
            TIMESTAMP '2023-01-01'
        )) AS "timestamp",
        -- As JSON text a string keeps its quotes, so only true numbers can be cast.
        coalesce(
            temperature,
            try_cast((doc -> '$.temp')::VARCHAR AS DOUBLE),
            try_cast((doc -> '$.temperature')::VARCHAR AS DOUBLE),
            0
        ) AS temperature,
        coalesce(
            humidity,
            if(json_type(doc, '$.humidity') LIKE '%BIGINT',
                try_cast(doc ->> '$.humidity' AS INTEGER), NULL),
            0
        ) AS humidity,
        coalesce(wind_speed, try_cast((doc -> '$.wind_speed')::VARCHAR AS DOUBLE), 0) AS wind_speed,
        coalesce(
            weather_condition,
            if(json_type(doc, '$.weather_main') = 'VARCHAR', doc ->> '$.weather_main', NULL),
            if(json_type(doc, '$.weather_condition') = 'VARCHAR',
                doc ->> '$.weather_condition', NULL),
            'Unknown'
        ) AS weather_condition,
        coalesce(
            weather_description,
            if(json_type(doc, '$.weather_description') = 'VARCHAR',
                doc ->> '$.weather_description', NULL),
            'Unknown'
        ) AS weather_description
    FROM typed_files
    WHERE json_type(doc) = 'OBJECT'
)
SELECT
    *,
    CASE WHEN weather_condition = 'Clear' THEN 'Clear'
        WHEN weather_condition IN ('Rain', 'Drizzle', 'Thunderstorm') THEN 'Rainy'
        WHEN weather_condition = 'Snow' THEN 'Snowy' ELSE 'Other' END AS weather_category,
    hour("timestamp")::INTEGER AS hour_of_day,
    (dayofweek("timestamp") + 1)::INTEGER AS day_of_week
FROM rescued
