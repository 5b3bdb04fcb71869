SELECT
    location_name,
    latitude,
    longitude,
    concat_ws(
        ',',
        CASE WHEN temperature_2m THEN 'temperature_2m' END,
        CASE WHEN relative_humidity_2m THEN 'relative_humidity_2m' END,
        CASE WHEN precipitation THEN 'precipitation' END,
        CASE WHEN wind_speed_10m THEN 'wind_speed_10m' END,
        CASE WHEN wind_direction_10m THEN 'wind_direction_10m' END,
        CASE WHEN pressure_msl THEN 'pressure_msl' END
    ) AS hourly,
    'GMT' AS timezone,
    16 AS forecast_days
FROM ingestion_config
