WITH archived AS (
    SELECT * FROM ({{captures}})
    QUALIFY row_number() OVER (PARTITION BY file_digest ORDER BY captured_at, file_name) = 1
)
SELECT
    object_key,
    coalesce(archived.file_name, stored.file_name) AS file_name,
    CASE
        WHEN archived.file_name IS NULL THEN 'kept'
        WHEN stored.file_name IS NULL THEN 'added'
        ELSE 'replaced'
    END AS action,
    coalesce(archived.file_digest, stored.file_digest) AS file_digest
FROM archived FULL JOIN ({{raw_digests}}) AS stored USING (object_key)
