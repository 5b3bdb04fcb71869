SELECT
    submission_id,
    (SELECT coalesce(max(id), 0) FROM ingestion_config)
        + row_number() OVER (ORDER BY submission_id) AS id,
    submitted_at AS meta_created_at,
    submitted_at AS meta_updated_at
FROM (SELECT DISTINCT * FROM config_submissions)
