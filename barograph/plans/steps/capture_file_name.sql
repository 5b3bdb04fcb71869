SELECT DISTINCT
    response_id,
    'provider-16day-hourly-forecast_' || url_encode(location_name)
        || strftime(requested_at AT TIME ZONE 'UTC', '_%Y%m%d%H%M.json') AS file_name
FROM fetch_responses
