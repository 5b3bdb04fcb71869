WITH days AS (
    SELECT location_name, valid_date, min(celsius) AS low, max(celsius) AS high
    FROM ({{latest_readings}})
    GROUP BY ALL
)
SELECT
    valid_date,
    'warmest' AS kind,
    row_number() OVER (PARTITION BY valid_date ORDER BY high DESC, location_name)::INT AS place,
    location_name,
    high AS celsius
FROM days
QUALIFY place <= 10
UNION ALL
SELECT
    valid_date,
    'coldest',
    row_number() OVER (PARTITION BY valid_date ORDER BY low, location_name)::INT AS place,
    location_name,
    low
FROM days
QUALIFY place <= 10
