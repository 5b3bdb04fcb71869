-- The haversine distance of every two locations on the globe, and of each to itself.
WITH places AS (
    SELECT id, location_name, radians(latitude::DOUBLE) AS phi, radians(longitude::DOUBLE) AS theta
    FROM ingestion_config
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT
    a.id,
    a.location_name,
    b.id AS other_id,
    b.location_name AS other_name,
    2 * 6371000 * asin(least(1, sqrt(
        pow(sin((b.phi - a.phi) / 2), 2)
            + cos(a.phi) * cos(b.phi) * pow(sin((b.theta - a.theta) / 2), 2)
    ))) AS metres
FROM places AS a, places AS b
