WITH RECURSIVE fields(object_key, stored_at, field_path, content) AS (
    SELECT object_key, stored_at, NULL::VARCHAR, document FROM ({{parsed_objects}}) WHERE is_object
    UNION ALL
    SELECT
        object_key,
        stored_at,
        if(name IS NULL, field_path || '[]', concat_ws('.', field_path, name)),
        child
    FROM (
        SELECT
            * EXCLUDE (content),
            unnest(json_keys(content)) AS name,
            unnest(json_extract(content, '$.*') || json_extract(content, '$[*]')) AS child
        FROM fields
    )
)
SELECT
    field_path,
    CASE
        WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(content) = 'VARCHAR' THEN 'string'
        ELSE lower(coalesce(json_type(content), 'NULL'))
    END AS json_type,
    count(DISTINCT object_key) AS object_count,
    count(*) AS value_count,
    min(stored_at) AS first_seen,
    max(stored_at) AS last_seen
FROM fields
WHERE field_path IS NOT NULL
GROUP BY 1, 2
