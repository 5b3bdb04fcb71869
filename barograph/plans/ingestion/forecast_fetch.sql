WITH decisive AS (
    SELECT * FROM ({{judged_responses}})
    WHERE attempt IN (1, 2)
    QUALIFY row_number() OVER (
        PARTITION BY run_at, location_name
        ORDER BY is_good DESC, if(is_good, attempt, -attempt),
            if(is_good, response_id, -response_id)
    ) = 1
)
SELECT
    run_at,
    location_name,
    if(is_good, 'ok', 'failed') AS outcome,
    if(is_good, attempt, 2) AS attempts,
    response_id,
    http_status,
    strlen(body) AS body_bytes
FROM (
    SELECT run_at, location_name
    FROM (SELECT DISTINCT run_at FROM fetch_responses), ingestion_config
)
LEFT JOIN decisive USING (run_at, location_name)
