-- The newest reading of each location and valid time.
SELECT * FROM ({{readings}})
QUALIFY row_number() OVER (
    PARTITION BY location_name, valid_datetime_utc ORDER BY capture_datetime_utc DESC
) = 1
