SELECT
    response_id, run_at, file_name, file_digest, is_duplicate,
    NOT is_duplicate
        AND row_number() OVER (PARTITION BY run_at, file_digest ORDER BY captured_at, file_name) = 1
        AS is_new
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM ingestion_log AS log
        WHERE log.file_digest = capture.file_digest
            AND log.meta_created_at >= capture.run_at - INTERVAL 24 HOURS
    ) AS is_duplicate
    FROM ({{captures}}) AS capture
)
