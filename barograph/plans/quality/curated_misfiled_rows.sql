WITH pieces AS (
    SELECT DISTINCT
        raw_object_key,
        regexp_extract(raw_object_key, '(?s)^[^_]+_(.+)_(\d{12})\.json$', 1) AS escaped_name,
        regexp_extract(raw_object_key, '(?s)^[^_]+_(.+)_(\d{12})\.json$', 2) AS stamp
    FROM curated_forecasts
), files AS (
    SELECT
        raw_object_key,
        ({{stamp_time}}) AS named_capture,
        named_capture IS NOT NULL AS is_well_formed,
        CASE WHEN is_well_formed THEN ({{unescaped_name}}) END AS named_location
    FROM pieces
)
SELECT
    raw_object_key,
    named_location,
    named_capture,
    count(*) AS row_count,
    count(*) FILTER (is_well_formed AND location_name IS DISTINCT FROM named_location)
        AS wrong_location_rows,
    count(*) FILTER (is_well_formed AND capture_datetime_utc IS DISTINCT FROM named_capture)
        AS wrong_capture_rows,
    count(*) FILTER (
        (valid_year, valid_month, valid_day, valid_hour)
            IS DISTINCT FROM (year(clock), month(clock), day(clock), hour(clock))
    ) AS wrong_date_rows
FROM (SELECT *, valid_datetime_utc AT TIME ZONE 'UTC' AS clock FROM curated_forecasts)
JOIN files USING (raw_object_key)
GROUP BY ALL
HAVING wrong_location_rows + wrong_capture_rows + wrong_date_rows > 0
