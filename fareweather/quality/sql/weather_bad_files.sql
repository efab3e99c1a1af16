SELECT
    file_path,
    landed_at,
    CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'not_json'
        WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
        WHEN dt IS NULL THEN 'no_dt'
        WHEN temperature IS NULL AND json_type(doc, '$.main.temp') != 'NULL'
            OR humidity IS NULL AND json_type(doc, '$.main.humidity') != 'NULL'
            OR wind_speed IS NULL AND json_type(doc, '$.wind.speed') != 'NULL'
            OR json_type(doc, '$.weather') NOT IN ('ARRAY', 'NULL') THEN 'wrong_type'
    END AS problem,
    length(body)::INTEGER AS body_length
FROM typed_files
WHERE problem IS NOT NULL
