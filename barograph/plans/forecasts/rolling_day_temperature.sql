SELECT
    location_name,
    valid_datetime_utc,
    count(*) OVER past_day AS window_hours,
    round(avg(celsius) OVER past_day, 9) AS mean_celsius,
    min(celsius) OVER past_day AS min_celsius,
    max(celsius) OVER past_day AS max_celsius,
    round(celsius - celsius_before, 9) AS day_change
FROM ({{latest_readings}})
LEFT JOIN (
    SELECT
        location_name,
        valid_datetime_utc + INTERVAL 24 HOURS AS valid_datetime_utc,
        celsius AS celsius_before
    FROM ({{latest_readings}})
) USING (location_name, valid_datetime_utc)
WINDOW past_day AS (
    PARTITION BY location_name ORDER BY epoch_us(valid_datetime_utc)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
