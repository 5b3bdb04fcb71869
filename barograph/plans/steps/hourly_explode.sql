SELECT object_key, position, time_text AS time, temperature_2m_celsius AS temperature_2m
FROM ({{temperature_hours}})
