SELECT
    object_key,
    raw_object_key,
    coalesce(location_name, '') AS location_name,
    capture_datetime_utc,
    strlen(payload) AS size_bytes
FROM ({{parsed_objects}})
