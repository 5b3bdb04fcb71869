SELECT
    manifest_id,
    key_position,
    's3a://' || bucket_name || '/' || object_key AS uri,
    object_key IN (SELECT object_key FROM raw_objects) AS object_exists
FROM ({{listed_keys}})
