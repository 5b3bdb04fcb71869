WITH launches AS (
    SELECT
        object_key,
        count(*) AS launches,
        first(manifest_id ORDER BY launched_at, manifest_id) AS first_manifest_id,
        first(bucket_name ORDER BY launched_at, manifest_id) AS bucket_name
    FROM (SELECT DISTINCT object_key, manifest_id FROM ({{listed_keys}}))
    JOIN load_manifests USING (manifest_id)
    GROUP BY object_key
)
SELECT
    object_key,
    's3a://' || bucket_name || '/' || object_key AS raw_object_uri,
    raw_object_key,
    launches,
    first_manifest_id,
    (SELECT min(id) FROM ingestion_log WHERE file_name = raw_object_key) AS log_id,
    temperature_row_count AS temperature_rows
FROM ({{parsed_objects}}) JOIN launches USING (object_key)
