SELECT
    file_name,
    meta_created_at AS logged_at,
    coalesce(copies, 0) AS raw_copies,
    coalesce(loaded, 0) AS curated_rows,
    CASE
        WHEN id IS NULL THEN 'unlogged'
        WHEN loaded > 0 THEN 'loaded'
        WHEN copies > 0 THEN 'waiting'
        ELSE 'lost'
    END AS status
FROM ingestion_log
FULL JOIN (
    SELECT split_part(object_key, '/', -1) AS file_name, count(*) AS copies
    FROM raw_objects GROUP BY ALL
) USING (file_name)
FULL JOIN (
    SELECT raw_object_key AS file_name, count(*) AS loaded FROM curated_forecasts GROUP BY ALL
) USING (file_name)
