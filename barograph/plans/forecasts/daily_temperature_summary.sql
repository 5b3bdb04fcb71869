SELECT
    location_name,
    valid_date,
    count(*) AS hours,
    min(celsius) AS min_celsius,
    max(celsius) AS max_celsius,
    round(avg(celsius), 9) AS mean_celsius,
    first(valid_datetime_utc ORDER BY celsius, valid_datetime_utc) AS coldest_at,
    first(valid_datetime_utc ORDER BY celsius DESC, valid_datetime_utc) AS warmest_at
FROM ({{latest_readings}})
GROUP BY ALL
