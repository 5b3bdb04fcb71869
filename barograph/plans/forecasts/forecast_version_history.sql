WITH changes AS (
    SELECT
        *,
        celsius IS DISTINCT FROM lag(celsius) OVER (
            PARTITION BY location_name, valid_datetime_utc ORDER BY capture_datetime_utc
        ) AS is_change
    FROM ({{readings}})
), numbered AS (
    SELECT
        *,
        sum(is_change::INT) OVER (
            PARTITION BY location_name, valid_datetime_utc ORDER BY capture_datetime_utc
        )::INT AS version
    FROM changes
)
SELECT
    location_name,
    valid_datetime_utc,
    version,
    min(celsius) AS temperature_2m_celsius,
    min(capture_datetime_utc) AS known_from,
    lead(known_from) OVER (
        PARTITION BY location_name, valid_datetime_utc ORDER BY version
    ) AS known_until,
    count(*) AS captures
FROM numbered
GROUP BY location_name, valid_datetime_utc, version
