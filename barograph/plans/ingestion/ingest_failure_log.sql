WITH calls AS MATERIALIZED (SELECT * FROM ({{judged_responses}}) WHERE attempt IN (1, 2)),
last_calls AS (
    SELECT
        *,
        CASE WHEN ({{is_json_object}}) THEN
            CASE WHEN json_type(body, '$.reason') = 'VARCHAR' THEN body ->> '$.reason' END
        END AS provider_reason
    FROM calls
    QUALIFY row_number() OVER (
        PARTITION BY run_at, location_name, attempt ORDER BY response_id DESC
    ) = 1
)
SELECT
    run_at,
    location_name,
    attempt,
    response_id,
    http_status,
    error_text,
    CASE
        WHEN response_id IS NULL THEN 'no_record'
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status >= 400 THEN 'http_error'
        ELSE 'not_json'
    END AS cause,
    provider_reason
FROM (
    SELECT DISTINCT run_at, location_name, attempt
    FROM (SELECT DISTINCT run_at FROM fetch_responses), ingestion_config,
        (VALUES (1), (2)) t(attempt)
)
ANTI JOIN (FROM calls WHERE is_good) USING (run_at, location_name)
LEFT JOIN last_calls USING (run_at, location_name, attempt)
