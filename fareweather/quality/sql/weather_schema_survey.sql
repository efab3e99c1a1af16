WITH RECURSIVE objects AS (SELECT * FROM parsed_files WHERE json_type(doc) = 'OBJECT'),
nodes AS (
    SELECT file_path, landed_at, NULL::VARCHAR AS field_path, doc::JSON AS node FROM objects
    UNION ALL
    SELECT
        file_path, landed_at,
        if(json_type(node) = 'ARRAY', field_path || '[]', concat_ws('.', field_path, child.key)),
        child.value
    FROM nodes, json_each(node) child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT
    field_path,
    CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(node)) END AS json_type,
    count(DISTINCT file_path) AS num_files,
    count(DISTINCT file_path) / (SELECT count(*) FROM objects) AS file_share,
    min(landed_at) AS first_landed,
    max(landed_at) AS last_landed
FROM nodes
WHERE field_path IS NOT NULL
GROUP BY 1, 2
