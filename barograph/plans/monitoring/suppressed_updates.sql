WITH steps AS (
    SELECT
        location_name,
        captured_at,
        file_digest,
        outcome,
        file_digest <> lag(file_digest) OVER history AS is_change,
        lead(captured_at) OVER history AS next_capture
    FROM ({{captures}})
    JOIN (SELECT file_name, outcome FROM ({{ingest_backlog_replay}})) USING (file_name)
    WINDOW history AS (PARTITION BY location_name ORDER BY captured_at)
), numbered AS (
    SELECT
        *,
        count(*) FILTER (is_change) OVER (
            PARTITION BY location_name ORDER BY captured_at
        ) AS changes
    FROM steps
)
SELECT
    location_name,
    min(captured_at) AS changed_at,
    last(next_capture ORDER BY captured_at) AS changed_again_at,
    file_digest,
    count(*) AS captures
FROM numbered
WHERE changes > 0
GROUP BY location_name, changes, file_digest
HAVING bool_and(outcome = 'skipped')
