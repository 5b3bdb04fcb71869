WITH delivered AS MATERIALIZED (
    SELECT raw_object_key, valid_datetime_utc, temperature_2m_celsius FROM ({{temperature_rows}})
), stored AS (
    SELECT raw_object_key, valid_datetime_utc, temperature_2m_celsius FROM curated_forecasts
), compared AS (
    SELECT *, 'matching' AS kind FROM (FROM delivered INTERSECT ALL FROM stored)
    UNION ALL
    SELECT *, 'missing' FROM (FROM delivered EXCEPT ALL FROM stored)
    UNION ALL
    SELECT *, 'extra' FROM (FROM stored EXCEPT ALL FROM delivered)
)
SELECT
    raw_object_key,
    count(*) FILTER (kind = 'matching') AS matching_rows,
    count(*) FILTER (kind = 'missing') AS missing_rows,
    count(*) FILTER (kind = 'extra') AS extra_rows,
    CASE
        WHEN extra_rows > 0 THEN 'outdated'
        WHEN missing_rows > 0 THEN 'incomplete'
        ELSE 'exact'
    END AS status
FROM (SELECT DISTINCT raw_object_key FROM ({{parsed_objects}}) WHERE is_readable)
LEFT JOIN compared USING (raw_object_key)
GROUP BY raw_object_key
