WITH RECURSIVE batches AS MATERIALIZED (
    SELECT
        batch_id,
        row_number() OVER (ORDER BY min(submitted_at), batch_id) AS turn,
        count(*) AS submissions,
        list(location_name) AS names,
        CASE
            WHEN batch_id IN (
                SELECT batch_id FROM ({{config_violations}})
                WHERE rule NOT IN ('repeated', 'exists')
            ) THEN 'invalid'
            WHEN count(DISTINCT location_name) < count(*) THEN 'repeated'
        END AS fault
    FROM ({{typed_submissions}})
    GROUP BY batch_id
), applied AS (
    SELECT 0::BIGINT AS turn, '' AS outcome, coalesce(list(location_name), []) AS stored
    FROM ingestion_config
    UNION ALL
    SELECT
        batches.turn,
        coalesce(fault, if(list_has_any(names, stored), 'taken', 'committed')) AS verdict,
        if(verdict = 'committed', stored || names, stored)
    FROM applied JOIN batches ON batches.turn = applied.turn + 1
)
SELECT
    batch_id,
    outcome,
    submissions,
    if(outcome = 'committed', submissions, 0) AS stored_rows,
    len(stored) AS table_rows
FROM batches JOIN applied USING (turn)
