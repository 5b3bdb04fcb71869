SELECT
    floor(latitude)::INT AS cell_latitude,
    floor(longitude)::INT AS cell_longitude,
    valid_date,
    count(*) AS locations,
    min(low) AS min_celsius,
    max(high) AS max_celsius,
    round(avg(mean), 9) AS mean_celsius
FROM (
    SELECT
        location_name,
        valid_date,
        min(celsius) AS low,
        max(celsius) AS high,
        avg(celsius) AS mean
    FROM ({{latest_readings}})
    GROUP BY ALL
)
JOIN ingestion_config USING (location_name)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
