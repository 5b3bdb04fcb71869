SELECT
    location_name,
    count(*) AS rows_before,
    count(*) FILTER (is_kept) AS rows_after,
    count(DISTINCT capture_datetime_utc) AS captures_before,
    count(DISTINCT capture_datetime_utc) FILTER (is_kept) AS captures_after
FROM (
    SELECT
        *,
        location_name IS NULL
            OR capture_datetime_utc IS NULL
            OR capture_datetime_utc >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
            OR capture_datetime_utc = max(capture_datetime_utc) OVER (
                PARTITION BY location_name, (capture_datetime_utc AT TIME ZONE 'UTC')::DATE
            ) AS is_kept
    FROM curated_forecasts
)
GROUP BY ALL
