SELECT
    location_name,
    valid_date,
    max(celsius) FILTER (days_ahead = 0) AS high_d0,
    max(celsius) FILTER (days_ahead = 1) AS high_d1,
    max(celsius) FILTER (days_ahead = 3) AS high_d3,
    max(celsius) FILTER (days_ahead = 7) AS high_d7,
    max(celsius) FILTER (days_ahead = 14) AS high_d14
FROM (
    SELECT *, valid_date - (capture_datetime_utc AT TIME ZONE 'UTC')::DATE AS days_ahead
    FROM ({{readings}})
    QUALIFY rank() OVER (
        PARTITION BY location_name, valid_date, days_ahead ORDER BY capture_datetime_utc DESC
    ) = 1
)
GROUP BY ALL
