-- One row per readable document and variable, with its array if it has one.
SELECT
    object_key,
    location_name,
    document -> '$.hourly_units' AS units,
    unnest([
        'temperature_2m', 'relative_humidity_2m', 'precipitation',
        'wind_speed_10m', 'wind_direction_10m', 'pressure_msl'
    ]) AS variable,
    unnest([temperatures, humidities, precipitations, speeds, directions, pressures]) AS readings
FROM ({{parsed_objects}})
WHERE is_readable
