-- What each capture said about each location and valid time.
SELECT
    location_name,
    capture_datetime_utc,
    valid_datetime_utc,
    max(temperature_2m_celsius) AS celsius,
    (valid_datetime_utc AT TIME ZONE 'UTC')::DATE AS valid_date,
    epoch(valid_datetime_utc) - epoch(capture_datetime_utc) AS lead_seconds,
    floor(lead_seconds / 86400)::INT AS lead_day
FROM curated_forecasts
WHERE location_name IS NOT NULL
    AND capture_datetime_utc IS NOT NULL
    AND valid_datetime_utc IS NOT NULL
    AND isfinite(temperature_2m_celsius)
GROUP BY location_name, capture_datetime_utc, valid_datetime_utc
