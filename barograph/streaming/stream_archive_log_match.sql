SELECT
    object_key,
    stored_at,
    id IS NOT NULL AS is_matched,
    id AS log_id,
    meta_created_at AS logged_at
FROM raw_objects
LEFT JOIN ingestion_log
    ON file_name = split_part(object_key, '/', -1)
    AND meta_created_at BETWEEN stored_at AND stored_at + INTERVAL 10 MINUTES
