WITH breaks AS (
    SELECT
        *,
        coalesce(
            lag(celsius) OVER series >= 0
                OR valid_datetime_utc <> lag(valid_datetime_utc) OVER series + INTERVAL 1 HOUR,
            true
        ) AS is_break
    FROM ({{latest_readings}})
    WINDOW series AS (PARTITION BY location_name ORDER BY valid_datetime_utc)
), spells AS (
    SELECT
        *,
        sum(is_break::INT) OVER (PARTITION BY location_name ORDER BY valid_datetime_utc) AS spell
    FROM breaks
    WHERE celsius < 0
)
SELECT
    location_name,
    min(valid_datetime_utc) AS first_hour,
    max(valid_datetime_utc) AS last_hour,
    count(*) AS hours,
    min(celsius) AS min_celsius
FROM spells
GROUP BY location_name, spell
