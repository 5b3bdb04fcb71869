-- The rows of a relation `objects` that are accepted when their runs are taken one at a time.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT
        response_id,
        run_at,
        captured_at,
        file_name,
        file_digest,
        dense_rank() OVER (ORDER BY run_at) AS run
    FROM objects
), log_after(run, response_id, file_name, file_digest, logged_at) AS (
    SELECT 0::BIGINT, NULL::BIGINT, file_name, file_digest, meta_created_at
    FROM (SELECT 1) LEFT JOIN ingestion_log ON true
    UNION ALL
    SELECT * FROM (
        SELECT run + 1, response_id, file_name, file_digest, logged_at
        FROM log_after
        WHERE run < (SELECT max(run) FROM numbered)
        UNION ALL
        SELECT run, response_id, file_name, file_digest, run_at
        FROM numbered AS capture
        WHERE run = (SELECT max(run) + 1 FROM log_after)
            AND NOT EXISTS (SELECT 1 FROM log_after AS log WHERE log.file_name = capture.file_name)
            AND NOT EXISTS (
                SELECT 1 FROM log_after AS log
                WHERE log.file_digest = capture.file_digest
                    AND log.logged_at >= capture.run_at - INTERVAL 24 HOURS
            )
        QUALIFY row_number() OVER (PARTITION BY file_digest ORDER BY captured_at, file_name) = 1
    )
)
SELECT * FROM ({{parsed_payloads}}) WHERE response_id IN (SELECT response_id FROM log_after)
