-- The rows of a relation `objects`, with the arrays of their payload and whether it is readable.
SELECT
    * EXCLUDE (json_text),
    document IS NOT NULL AS is_object,
    is_object
        AND coalesce(json_type(document, '$.hourly'), 'NULL') IN ('NULL', 'OBJECT')
        AND coalesce(json_type(document, '$.hourly.time'), 'NULL') IN ('NULL', 'ARRAY')
        AND list_has_all(['NULL', 'VARCHAR'], json_type(document, '$.hourly.time[*]'))
        AND list_bool_and(list_transform(
            json_extract(document, [
                '$.hourly.temperature_2m', '$.hourly.relative_humidity_2m',
                '$.hourly.precipitation', '$.hourly.wind_speed_10m',
                '$.hourly.wind_direction_10m', '$.hourly.pressure_msl'
            ]),
            lambda field: field IS NULL OR json_type(field) = 'NULL' OR (
                json_type(field) = 'ARRAY'
                AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(field, '$[*]'))
            )
        )) AS is_readable,
    try_cast(document -> '$.hourly.time' AS VARCHAR[]) AS times,
    try_cast(document -> '$.hourly.temperature_2m' AS DOUBLE[]) AS temperatures,
    try_cast(document -> '$.hourly.relative_humidity_2m' AS DOUBLE[]) AS humidities,
    try_cast(document -> '$.hourly.precipitation' AS DOUBLE[]) AS precipitations,
    try_cast(document -> '$.hourly.wind_speed_10m' AS DOUBLE[]) AS speeds,
    try_cast(document -> '$.hourly.wind_direction_10m' AS DOUBLE[]) AS directions,
    try_cast(document -> '$.hourly.pressure_msl' AS DOUBLE[]) AS pressures,
    CASE WHEN is_readable AND times IS NOT NULL AND temperatures IS NOT NULL
        THEN greatest(len(times), len(temperatures)) ELSE 0
    END AS temperature_row_count
FROM (
    SELECT *, CASE WHEN ({{is_json_object}}) THEN json_text::JSON END AS document
    FROM (SELECT *, payload AS json_text FROM objects)
)
