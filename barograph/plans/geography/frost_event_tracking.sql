WITH RECURSIVE frost AS MATERIALIZED (
    SELECT
        location_name,
        valid_date,
        min(celsius) AS low,
        row_number() OVER (ORDER BY valid_date, location_name) AS node
    FROM ({{latest_readings}})
    WHERE celsius < 0
    GROUP BY location_name, valid_date
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM ({{location_distances}}) AS pair
    JOIN frost AS a ON a.location_name = pair.location_name
    JOIN frost AS b ON b.location_name = pair.other_name
    WHERE metres <= 50000 AND abs(a.valid_date - b.valid_date) <= (id = other_id)::INT
), reached(node, origin) AS (
    SELECT node, node FROM links GROUP BY node HAVING min(other) = node
    UNION
    SELECT other, origin FROM reached JOIN links USING (node)
)
SELECT
    min(valid_date) AS first_date,
    arg_min(location_name, node) AS first_location,
    max(valid_date) AS last_date,
    count(DISTINCT location_name) AS locations,
    count(*) AS frost_days,
    min(low) AS min_celsius
FROM frost JOIN (SELECT node, min(origin) AS event FROM reached GROUP BY node) USING (node)
GROUP BY event
