SELECT
    location_name,
    valid_datetime_utc,
    max(capture_datetime_utc) AS capture_datetime_utc,
    arg_max(celsius, capture_datetime_utc) AS temperature_2m_celsius,
    count(*) AS captures
FROM ({{readings}})
GROUP BY ALL
