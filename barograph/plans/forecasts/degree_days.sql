WITH days AS (
    SELECT location_name, valid_date, (min(celsius) + max(celsius)) / 2 AS middle
    FROM ({{latest_readings}})
    GROUP BY ALL
    HAVING count(DISTINCT hour(valid_datetime_utc AT TIME ZONE 'UTC')) = 24
)
SELECT
    location_name,
    valid_date,
    round(greatest(0, 18 - middle), 9) AS heating,
    round(greatest(0, middle - 18), 9) AS cooling,
    round(sum(greatest(0, 18 - middle)) OVER so_far, 9) AS heating_to_date,
    round(sum(greatest(0, middle - 18)) OVER so_far, 9) AS cooling_to_date
FROM days
WINDOW so_far AS (PARTITION BY location_name, date_trunc('month', valid_date) ORDER BY valid_date)
