SELECT * FROM ingestion_log
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM ingestion_log)
        + row_number() OVER (ORDER BY run_at, file_name),
    file_name, file_digest, run_at, run_at
FROM ({{new_payloads}}) ANTI JOIN ingestion_log USING (file_name)
