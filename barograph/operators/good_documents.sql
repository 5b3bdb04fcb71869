-- The good responses, with their names and digests.
SELECT
    * EXCLUDE (body, json_text),
    date_trunc('minute', requested_at) AS captured_at,
    sha256(payload) AS file_digest,
    'provider-16day-hourly-forecast_' || url_encode(location_name)
        || strftime(requested_at AT TIME ZONE 'UTC', '_%Y%m%d%H%M.json') AS file_name,
    'forecast_raw/location_name=' || url_encode(location_name) || strftime(
        requested_at AT TIME ZONE 'UTC',
        '/capture_year=%Y/capture_month=%m/capture_day=%d/capture_hour=%H/capture_minute=%M/'
    ) || file_name AS object_key
FROM (
    SELECT *, CASE WHEN is_good THEN ({{canonical_text}}) END AS payload FROM ({{judged_responses}})
)
WHERE is_good
