WITH RECURSIVE links AS MATERIALIZED (
    SELECT id, other_id FROM ({{location_distances}}) WHERE metres <= 15000
), reached(id, other_id) AS (
    SELECT * FROM links
    UNION
    SELECT reached.id, links.other_id FROM reached JOIN links ON links.id = reached.other_id
)
SELECT id, location_name, min(other_id) AS group_id, count(*) AS group_size
FROM reached JOIN ingestion_config USING (id)
GROUP BY ALL
