WITH newest AS (
    SELECT
        location_name,
        capture_datetime_utc AS last_capture,
        floor((epoch(TIMESTAMPTZ '2025-01-05 06:00:00+00') - epoch(last_capture)) / 60)::BIGINT
            AS age_minutes,
        max(valid_datetime_utc) FILTER (isfinite(temperature_2m_celsius)) AS forecast_until
    FROM curated_forecasts
    WHERE location_name IS NOT NULL AND capture_datetime_utc <= TIMESTAMPTZ '2025-01-05 06:00:00+00'
    GROUP BY location_name, capture_datetime_utc
    QUALIFY last_capture = max(last_capture) OVER (PARTITION BY location_name)
)
SELECT
    location_name,
    last_capture,
    age_minutes,
    forecast_until,
    CASE
        WHEN id IS NULL THEN 'retired'
        WHEN last_capture IS NULL THEN 'never'
        WHEN age_minutes > 1440 THEN 'stale'
        ELSE 'fresh'
    END AS status
FROM ingestion_config FULL JOIN newest USING (location_name)
