SELECT
    location_name,
    ((hour(valid_datetime_utc AT TIME ZONE 'UTC') + round(longitude / 15) + 240) % 24)::INT
        AS solar_hour,
    count(*) AS hours,
    round(avg(celsius), 9) AS mean_celsius,
    round(avg(celsius) - any_value(overall), 9) AS anomaly_celsius
FROM (
    SELECT *, avg(celsius) OVER (PARTITION BY location_name) AS overall FROM ({{latest_readings}})
)
JOIN ingestion_config USING (location_name)
GROUP BY 1, 2
