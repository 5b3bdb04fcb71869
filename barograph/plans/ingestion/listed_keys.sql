-- Every piece of every key list.
SELECT
    manifest_id,
    bucket_name,
    unnest(string_split(object_keys, ',')) AS object_key,
    generate_subscripts(string_split(object_keys, ','), 1)::INT AS key_position
FROM load_manifests
