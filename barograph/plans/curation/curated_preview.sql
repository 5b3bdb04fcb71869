SELECT * FROM curated_forecasts
ORDER BY
    capture_datetime_utc DESC NULLS LAST, raw_object_key, location_name, valid_datetime_utc,
    valid_year, valid_month, valid_day, valid_hour, temperature_2m_celsius
LIMIT 5
