WITH latest AS MATERIALIZED ({{latest_readings}}),
differences AS (
    SELECT
        own.location_name,
        own.valid_datetime_utc,
        any_value(own.celsius) - avg(other.celsius) AS difference
    FROM ({{location_distances}}) AS pair
    JOIN latest AS own ON own.location_name = pair.location_name
    JOIN latest AS other
        ON other.location_name = pair.other_name
            AND other.valid_datetime_utc = own.valid_datetime_utc
    WHERE id <> other_id AND metres <= 50000
    GROUP BY ALL
)
SELECT
    location_name,
    count(*) AS hours,
    round(avg(difference), 9) AS mean_difference,
    round(avg(abs(difference)), 9) AS mean_abs_difference
FROM differences
GROUP BY ALL
