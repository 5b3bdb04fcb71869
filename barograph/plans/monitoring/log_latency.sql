WITH delays AS (
    SELECT
        regexp_extract(file_name, '_(\d{12})\.json$', 1) AS stamp,
        ({{stamp_time}}) AS captured_at,
        floor((epoch_us(meta_created_at) - epoch_us(captured_at)) / 1e6)::BIGINT AS delay
    FROM ingestion_log
)
SELECT
    (captured_at AT TIME ZONE 'UTC')::DATE AS capture_date,
    count(*) AS files,
    count(*) FILTER (delay > 3600) AS late_files,
    list(delay ORDER BY delay)[(50 * files + 99) // 100] AS median_seconds,
    list(delay ORDER BY delay)[(95 * files + 99) // 100] AS p95_seconds,
    max(delay) AS max_seconds
FROM delays
WHERE captured_at IS NOT NULL
GROUP BY 1
