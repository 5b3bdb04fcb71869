SELECT
    location_name,
    valid_datetime_utc,
    capture_datetime_utc,
    celsius AS temperature_2m_celsius,
    floor(lead_seconds / 60)::BIGINT AS lead_minutes
FROM ({{readings}})
WHERE lead_day >= 1
QUALIFY row_number() OVER (PARTITION BY location_name, valid_datetime_utc ORDER BY lead_seconds) = 1
