SELECT object_key, position, valid_datetime_utc, temperature_2m_celsius FROM ({{temperature_hours}})
