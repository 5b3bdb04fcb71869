SELECT
    raw_object_key,
    count(*) AS row_count,
    count(*) - count(valid_datetime_utc) AS null_times,
    count(*) - count(temperature_2m_celsius) AS null_temperatures,
    count(valid_datetime_utc) - count(DISTINCT valid_datetime_utc) AS repeated_rows,
    count(DISTINCT valid_datetime_utc) FILTER (temperatures > 0) AS filled_hours,
    count(DISTINCT valid_datetime_utc) FILTER (temperatures > 1) AS conflicting_hours,
    row_count = 384 AND filled_hours = 384 AS is_complete
FROM (
    SELECT
        *,
        count(DISTINCT temperature_2m_celsius) FILTER (isfinite(temperature_2m_celsius))
            OVER (PARTITION BY raw_object_key, valid_datetime_utc) AS temperatures
    FROM curated_forecasts
)
GROUP BY raw_object_key
