SELECT submission_id, batch_id, column_name, rule
FROM (
    SELECT
        *,
        count(location_name) OVER (PARTITION BY location_name) > 1 AS is_repeated,
        location_name IN (SELECT location_name FROM ingestion_config) AS is_stored
    FROM ({{typed_submissions}})
), LATERAL (VALUES
    ('location_name', 'required', location_name IS NULL),
    ('location_name', 'repeated', is_repeated),
    ('location_name', 'exists', is_stored),
    ('latitude', 'required', latitude_text IS NULL),
    ('latitude', 'not_number', NOT latitude_is_number),
    ('latitude', 'overflow', latitude_is_number AND latitude IS NULL),
    ('longitude', 'required', longitude_text IS NULL),
    ('longitude', 'not_number', NOT longitude_is_number),
    ('longitude', 'overflow', longitude_is_number AND longitude IS NULL),
    ('temperature_2m', 'required', temperature_2m IS NULL),
    ('relative_humidity_2m', 'required', relative_humidity_2m IS NULL),
    ('precipitation', 'required', precipitation IS NULL),
    ('wind_speed_10m', 'required', wind_speed_10m IS NULL),
    ('wind_direction_10m', 'required', wind_direction_10m IS NULL),
    ('pressure_msl', 'required', pressure_msl IS NULL)
) AS rules(column_name, rule, is_broken)
WHERE is_broken
