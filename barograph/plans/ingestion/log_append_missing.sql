WITH missing AS (
    SELECT * FROM ({{raw_digests}})
    WHERE file_digest IS NOT NULL AND file_name NOT IN (SELECT file_name FROM ingestion_log)
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY stored_at, object_key) = 1
)
SELECT *, false AS is_new FROM ingestion_log
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM ingestion_log)
        + row_number() OVER (ORDER BY stored_at, file_name),
    file_name, file_digest, stored_at, stored_at, true
FROM missing
