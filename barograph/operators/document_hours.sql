-- One row per readable document that has times, and position up to its longest array.
SELECT
    *,
    ({{valid_time}}) AS valid_datetime_utc,
    (valid_datetime_utc AT TIME ZONE 'UTC')::DATE AS valid_date,
    year(valid_date)::INT AS valid_year,
    month(valid_date)::INT AS valid_month,
    day(valid_date)::INT AS valid_day,
    hour(valid_datetime_utc AT TIME ZONE 'UTC')::INT AS valid_hour
FROM (
    SELECT
        object_key, stored_at, raw_object_key, location_name, capture_datetime_utc,
        temperature_row_count,
        unnest(range(greatest(
            len(times), len(temperatures), len(humidities), len(precipitations),
            len(speeds), len(directions), len(pressures)
        )))::INT AS position,
        unnest(times) AS time_text,
        unnest(temperatures) AS temperature_2m_celsius,
        unnest(humidities) AS relative_humidity_2m_percentage,
        unnest(precipitations) AS precipitation_mm,
        unnest(speeds) AS wind_speed_10m_kmh,
        unnest(directions) AS wind_direction_10m_degrees,
        unnest(pressures) AS pressure_msl_hpa
    FROM ({{parsed_objects}})
    WHERE is_readable AND times IS NOT NULL
)
