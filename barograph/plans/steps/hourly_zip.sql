SELECT
    object_key,
    temperature_row_count::INT AS pairs,
    (pairs - len(times))::INT AS padded_times,
    (pairs - len(temperatures))::INT AS padded_temperatures
FROM ({{parsed_objects}})
WHERE is_readable AND times IS NOT NULL AND temperatures IS NOT NULL
