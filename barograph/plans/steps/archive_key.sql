SELECT DISTINCT
    response_id,
    'forecast_raw/location_name=' || url_encode(location_name) || strftime(
        requested_at AT TIME ZONE 'UTC',
        '/capture_year=%Y/capture_month=%m/capture_day=%d/capture_hour=%H/capture_minute=%M/'
    ) || file_name AS object_key
FROM fetch_responses JOIN ({{capture_file_name}}) USING (response_id)
