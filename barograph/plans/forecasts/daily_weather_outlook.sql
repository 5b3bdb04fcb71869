WITH newest AS (
    SELECT * FROM ({{document_hours}})
    WHERE valid_datetime_utc IS NOT NULL
        AND location_name IS NOT NULL
        AND capture_datetime_utc IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY location_name ORDER BY capture_datetime_utc DESC, object_key DESC
    ) = 1
        AND row_number() OVER (PARTITION BY object_key, valid_datetime_utc ORDER BY position) = 1
)
SELECT
    location_name,
    valid_date,
    capture_datetime_utc,
    count(*) AS hours,
    min(temperature_2m_celsius) AS min_celsius,
    max(temperature_2m_celsius) AS max_celsius,
    round(avg(relative_humidity_2m_percentage), 9) AS mean_humidity,
    round(sum(precipitation_mm), 9) AS precipitation_mm,
    max(wind_speed_10m_kmh) AS max_wind_kmh,
    round(avg(pressure_msl_hpa), 9) AS mean_pressure_hpa
FROM newest
GROUP BY ALL
