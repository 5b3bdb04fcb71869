SELECT
    object_key,
    len(times)::INT AS time_length,
    len(temperatures)::INT AS temperature_2m_length,
    len(humidities)::INT AS relative_humidity_2m_length,
    len(precipitations)::INT AS precipitation_length,
    len(speeds)::INT AS wind_speed_10m_length,
    len(directions)::INT AS wind_direction_10m_length,
    len(pressures)::INT AS pressure_msl_length
FROM ({{parsed_objects}})
WHERE is_readable AND object_key IN (SELECT object_key FROM ({{listed_keys}}))
