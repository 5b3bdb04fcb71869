SELECT
    location_name,
    valid_datetime_utc,
    capture_datetime_utc,
    temperature_2m_celsius,
    CASE
        WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER hour THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM (
    SELECT *, true AS is_stored FROM curated_forecasts
    UNION ALL
    SELECT *, false FROM ({{temperature_rows}})
)
WHERE location_name IS NOT NULL
    AND capture_datetime_utc IS NOT NULL
    AND valid_datetime_utc IS NOT NULL
    AND isfinite(temperature_2m_celsius)
WINDOW hour AS (PARTITION BY location_name, valid_datetime_utc)
QUALIFY row_number() OVER (
    hour ORDER BY capture_datetime_utc DESC, temperature_2m_celsius DESC, is_stored DESC
) = 1
