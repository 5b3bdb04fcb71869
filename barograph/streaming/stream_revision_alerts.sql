SELECT
    location_name,
    valid_datetime_utc,
    capture_datetime_utc,
    celsius AS temperature_2m_celsius,
    lag(capture_datetime_utc) OVER history AS previous_capture,
    lag(celsius) OVER history AS previous_celsius,
    round(celsius - previous_celsius, 6) AS change_celsius
FROM ({{readings}})
WINDOW history AS (PARTITION BY location_name, valid_datetime_utc ORDER BY capture_datetime_utc)
QUALIFY abs(change_celsius) >= 3 AND lead_seconds BETWEEN 0 AND 168 * 3600
