SELECT
    CASE grouping(location_name, valid_year, valid_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'location' ELSE 'total'
    END AS level,
    location_name,
    valid_year,
    valid_month,
    count(*) AS hours,
    min(celsius) AS min_celsius,
    max(celsius) AS max_celsius,
    round(avg(celsius), 9) AS mean_celsius
FROM (
    SELECT *, year(valid_date)::INT AS valid_year, month(valid_date)::INT AS valid_month
    FROM ({{latest_readings}})
)
GROUP BY ROLLUP (location_name, valid_year, valid_month)
HAVING count(*) > 0
