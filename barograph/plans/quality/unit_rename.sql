SELECT
    object_key,
    variable,
    coalesce(variable || ' (' || (units ->> variable) || ')', variable) AS source_label,
    CASE source_label
        WHEN 'temperature_2m (°C)' THEN 'temperature_2m_celsius'
        WHEN 'relative_humidity_2m (%)' THEN 'relative_humidity_2m_percentage'
        WHEN 'precipitation (mm)' THEN 'precipitation_mm'
        WHEN 'wind_speed_10m (km/h)' THEN 'wind_speed_10m_kmh'
        WHEN 'pressure_msl (hPa)' THEN 'pressure_msl_hpa'
        ELSE source_label
    END AS column_name,
    column_name <> source_label AS is_renamed,
    list_count(readings) AS value_count
FROM ({{document_variables}})
WHERE readings IS NOT NULL
