SELECT
    location_name,
    lag(capture_datetime_utc) OVER (
        PARTITION BY location_name ORDER BY capture_datetime_utc
    ) AS gap_start,
    capture_datetime_utc AS gap_end,
    floor((epoch(gap_end) - epoch(gap_start)) / 60)::BIGINT AS gap_minutes
FROM (SELECT DISTINCT location_name, capture_datetime_utc FROM curated_forecasts)
WHERE location_name IS NOT NULL AND capture_datetime_utc IS NOT NULL
QUALIFY epoch(gap_end) - epoch(gap_start) > 86400
