SELECT
    location_name,
    valid_datetime_utc,
    count(*)::INT AS members,
    round(avg(celsius), 9) AS mean_celsius,
    min(celsius) AS min_celsius,
    max(celsius) AS max_celsius,
    round(stddev_samp(celsius), 9) AS spread_celsius,
    round(count(*) FILTER (celsius < 0) / count(*), 9) AS frost_share
FROM (
    SELECT * FROM ({{readings}})
    QUALIFY row_number() OVER (
        PARTITION BY location_name, valid_datetime_utc ORDER BY lead_seconds
    ) <= 5
)
GROUP BY ALL
