WITH readings AS MATERIALIZED ({{readings}}),
captures AS (
    SELECT
        *,
        lag(capture_datetime_utc) OVER (PARTITION BY location_name ORDER BY capture_datetime_utc)
        AS previous_capture
    FROM (SELECT DISTINCT location_name, capture_datetime_utc FROM readings)
)
SELECT
    location_name,
    capture_datetime_utc,
    previous_capture,
    count(previous) AS shared_hours,
    count(*) FILTER (celsius <> previous) AS changed_hours,
    round(avg(celsius - previous), 9) AS mean_change,
    round(avg(abs(celsius - previous)), 9) AS mean_abs_change,
    round(max(abs(celsius - previous)), 9) AS max_abs_change
FROM captures
JOIN readings USING (location_name, capture_datetime_utc)
LEFT JOIN (
    SELECT
        location_name,
        capture_datetime_utc AS previous_capture,
        valid_datetime_utc,
        celsius AS previous
    FROM readings
) USING (location_name, previous_capture, valid_datetime_utc)
WHERE previous_capture IS NOT NULL
GROUP BY ALL
