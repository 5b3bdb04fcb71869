WITH RECURSIVE received AS MATERIALIZED (
    SELECT DISTINCT location_name, file_digest FROM ({{good_documents}})
    WHERE json_type(payload, '$.hourly') = 'OBJECT'
), links AS MATERIALIZED (
    SELECT a.location_name, b.location_name AS other_name, file_digest
    FROM received AS a JOIN received AS b USING (file_digest)
), reached(location_name, other_name) AS (
    SELECT location_name, other_name FROM links
    UNION
    SELECT reached.location_name, links.other_name
    FROM reached JOIN links ON links.location_name = reached.other_name
)
SELECT
    location_name,
    min(other_name) AS group_name,
    count(*) AS group_size,
    (
        SELECT count(DISTINCT file_digest) FROM links
        WHERE links.location_name = reached.location_name
            AND links.other_name <> links.location_name
    ) AS shared_digests
FROM reached
GROUP BY location_name
