SELECT * FROM ingestion_config
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM ingestion_config)
        + row_number() OVER (ORDER BY submission_id),
    location_name, {{location_settings}}, submitted_at, submitted_at
FROM ({{typed_submissions}})
WHERE batch_id NOT IN (SELECT batch_id FROM ({{config_violations}}))
