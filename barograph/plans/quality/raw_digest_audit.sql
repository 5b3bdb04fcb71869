SELECT
    object_key,
    stored.file_digest AS actual_digest,
    log.file_digest AS logged_digest,
    CASE
        WHEN actual_digest IS NULL THEN 'not_json'
        WHEN logged_digest IS NULL THEN 'unlogged'
        WHEN actual_digest = logged_digest THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM ({{raw_digests}}) AS stored LEFT JOIN ingestion_log AS log USING (file_name)
