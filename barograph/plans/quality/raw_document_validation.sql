SELECT
    object_key,
    CASE
        WHEN NOT is_object THEN 'not_json'
        WHEN NOT is_readable THEN 'wrong_type'
        WHEN coalesce(len(times), 0) = 0 THEN 'no_hours'
        WHEN coalesce(list_count(temperatures), 0) = 0 THEN 'no_temperature'
        WHEN list_bool_or(list_transform(
            [temperatures, humidities, precipitations, speeds, directions, pressures],
            lambda readings: len(readings) <> len(times)
        )) THEN 'length_mismatch'
        WHEN list_count(instants) < len(times) THEN 'bad_time'
        WHEN list_unique(instants) < len(times) THEN 'repeated_time'
        WHEN location_name IS NULL OR capture_datetime_utc IS NULL THEN 'bad_key'
        ELSE 'ok'
    END AS status,
    CASE WHEN is_readable THEN coalesce(len(times), 0)::INT END AS hour_count
FROM (
    SELECT *, list_transform(times, lambda time_text: ({{valid_time}})) AS instants
    FROM ({{parsed_objects}})
)
