WITH winds AS (
    SELECT
        location_name,
        wind_speed_10m_kmh AS speed,
        (wind_direction_10m_degrees % 360 + 360) % 360 AS degrees
    FROM ({{document_hours}})
    WHERE location_name IS NOT NULL
        AND capture_datetime_utc IS NOT NULL
        AND valid_datetime_utc IS NOT NULL
        AND speed IS NOT NULL AND degrees IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_name, valid_datetime_utc
        ORDER BY capture_datetime_utc DESC, object_key DESC, position DESC
    ) = 1
)
SELECT
    location_name,
    CASE
        WHEN speed < 1 THEN 'calm'
        WHEN degrees < 22.5 OR degrees >= 337.5 THEN 'N'
        WHEN degrees < 67.5 THEN 'NE'
        WHEN degrees < 112.5 THEN 'E'
        WHEN degrees < 157.5 THEN 'SE'
        WHEN degrees < 202.5 THEN 'S'
        WHEN degrees < 247.5 THEN 'SW'
        WHEN degrees < 292.5 THEN 'W'
        ELSE 'NW'
    END AS sector,
    count(*) AS hours,
    count(*) / sum(count(*)) OVER (PARTITION BY location_name) AS share,
    avg(speed) AS mean_kmh,
    max(speed) AS max_kmh
FROM winds
GROUP BY 1, 2
