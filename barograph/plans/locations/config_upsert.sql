WITH last_sound AS (
    SELECT * FROM ({{typed_submissions}})
    WHERE submission_id NOT IN (
        SELECT submission_id FROM ({{config_violations}}) WHERE rule NOT IN ('repeated', 'exists')
    )
    QUALIFY row_number() OVER (
        PARTITION BY location_name ORDER BY submitted_at DESC, submission_id DESC
    ) = 1
), updated AS (
    SELECT id, location_name, {{location_settings}}, meta_created_at, submitted_at, 'updated'
    FROM last_sound
    JOIN (
        SELECT id, location_name, meta_created_at, meta_updated_at FROM ingestion_config
    ) USING (location_name)
    WHERE submitted_at > meta_updated_at
)
SELECT *, 'kept' AS action FROM ingestion_config WHERE id NOT IN (SELECT id FROM updated)
UNION ALL
SELECT * FROM updated
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM ingestion_config)
        + row_number() OVER (ORDER BY submission_id),
    location_name, {{location_settings}}, submitted_at, submitted_at, 'inserted'
FROM last_sound
WHERE location_name NOT IN (SELECT location_name FROM ingestion_config)
