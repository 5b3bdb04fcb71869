WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT response_id, location_name, captured_at, file_digest FROM ({{good_documents}})
), accepted AS (
    SELECT * FROM arrivals
    QUALIFY row_number() OVER (PARTITION BY file_digest ORDER BY captured_at, response_id) = 1
    UNION ALL
    SELECT later.* FROM accepted JOIN arrivals AS later USING (file_digest)
    WHERE later.captured_at > accepted.captured_at + INTERVAL 24 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY file_digest ORDER BY later.captured_at, later.response_id
    ) = 1
)
SELECT * FROM accepted
