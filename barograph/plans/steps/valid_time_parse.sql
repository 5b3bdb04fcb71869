SELECT time_text AS time, valid_datetime_utc, count(*) AS occurrences
FROM ({{temperature_hours}})
GROUP BY ALL
