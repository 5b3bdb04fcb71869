SELECT
    id,
    CASE WHEN minute IS NOT NULL THEN ({{unescaped_name}}) END AS location_name,
    minute AS captured_at,
    'forecast_raw/location_name=' || escaped_name || strftime(
        minute AT TIME ZONE 'UTC',
        '/capture_year=%Y/capture_month=%m/capture_day=%d/capture_hour=%H/capture_minute=%M/'
    ) || file_name AS object_key
FROM (
    SELECT
        *,
        regexp_extract(file_name, '(?s)^[^_]+_(.+)_(\d{12})\.json$', 1) AS escaped_name,
        regexp_extract(file_name, '(?s)^[^_]+_(.+)_(\d{12})\.json$', 2) AS stamp,
        ({{stamp_time}}) AS minute
    FROM ingestion_log
)
