raw_object_key, location_name, capture_datetime_utc, valid_datetime_utc,
valid_year, valid_month, valid_day, valid_hour, temperature_2m_celsius
