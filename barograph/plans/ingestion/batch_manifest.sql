SELECT
    run_hour,
    list_number,
    count(*) AS key_count,
    string_agg(object_key, ',' ORDER BY object_key) AS object_keys
FROM (
    SELECT
        object_key,
        to_timestamp(floor(epoch(stored_at) / 3600) * 3600) AS run_hour,
        ((row_number() OVER (
            PARTITION BY run_hour ORDER BY object_key
        ) - 1) // 1024 + 1)::INT AS list_number
    FROM raw_objects
)
GROUP BY ALL
