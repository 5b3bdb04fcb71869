-- The raw objects, with what their keys and payloads say.
WITH pieces AS (
    SELECT
        *,
        nullif(regexp_extract('/' || object_key, '/location_name=([^/]+)/', 1), '') AS escaped_name,
        regexp_extract('/' || object_key, '/capture_year=(\d{4})/', 1)
            || regexp_extract('/' || object_key, '/capture_month=(\d\d)/', 1)
            || regexp_extract('/' || object_key, '/capture_day=(\d\d)/', 1)
            || regexp_extract('/' || object_key, '/capture_hour=(\d\d)/', 1)
            || regexp_extract('/' || object_key, '/capture_minute=(\d\d)/', 1) AS stamp
    FROM raw_objects
), objects AS (
    SELECT
        * EXCLUDE (escaped_name, stamp),
        split_part(object_key, '/', -1) AS raw_object_key,
        ({{unescaped_name}}) AS location_name,
        ({{stamp_time}}) AS capture_datetime_utc
    FROM pieces
)
{{parsed_payloads}}
