-- Each raw object with its file name, and its digest if it is a JSON object.
SELECT
    object_key,
    stored_at,
    split_part(object_key, '/', -1) AS file_name,
    CASE WHEN ({{is_json_object}}) THEN sha256({{canonical_text}}) END AS file_digest
FROM (SELECT *, payload AS json_text FROM raw_objects)
