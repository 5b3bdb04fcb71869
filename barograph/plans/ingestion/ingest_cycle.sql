WITH objects AS (
    SELECT * FROM ({{good_documents}})
    WHERE run_at = (SELECT min(run_at) FROM fetch_responses)
        AND attempt IN (1, 2)
        AND location_name IN (SELECT location_name FROM ingestion_config)
    QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY attempt, response_id) = 1
), loaded AS (
    SELECT * FROM ({{parsed_payloads}}) AS answer
    WHERE NOT EXISTS (
        SELECT 1 FROM ingestion_log AS log
        WHERE log.file_name = answer.file_name OR (
            log.file_digest = answer.file_digest
            AND log.meta_created_at >= answer.run_at - INTERVAL 24 HOURS
        )
    )
    QUALIFY row_number() OVER (PARTITION BY file_digest ORDER BY captured_at, file_name) = 1
)
SELECT
    location_name,
    CASE
        WHEN objects.file_name IS NULL THEN 'failed'
        WHEN loaded.file_name IS NULL THEN 'skipped'
        ELSE 'loaded'
    END AS outcome,
    objects.file_name,
    objects.file_digest,
    loaded.object_key,
    coalesce(loaded.temperature_row_count, 0) AS curated_rows
FROM ingestion_config
LEFT JOIN objects USING (location_name)
LEFT JOIN loaded USING (location_name)
