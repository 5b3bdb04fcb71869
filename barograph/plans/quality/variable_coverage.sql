SELECT
    location_name,
    variable,
    requested,
    count(object_key) AS document_count,
    count(*) FILTER (list_count(readings) > 0) AS delivered_count,
    coalesce(sum(list_count(readings)), 0)::BIGINT AS value_count,
    requested AND delivered_count < document_count AS has_shortfall
FROM (
    UNPIVOT ingestion_config
    ON temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m, wind_direction_10m,
        pressure_msl
    INTO NAME variable VALUE requested
)
LEFT JOIN ({{document_variables}}) USING (location_name, variable)
GROUP BY location_name, variable, requested
