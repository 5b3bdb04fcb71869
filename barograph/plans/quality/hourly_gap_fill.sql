WITH pairs AS (
    SELECT
        location_name,
        capture_datetime_utc,
        valid_datetime_utc AS before_time,
        lead(valid_datetime_utc) OVER series AS after_time,
        celsius,
        lead(celsius) OVER series AS next_celsius
    FROM ({{readings}})
    WINDOW series AS (PARTITION BY location_name, capture_datetime_utc ORDER BY valid_datetime_utc)
), hours AS (
    SELECT *, (floor(epoch(before_time) / 3600) + unnest(range(1, 9))) * 3600 AS second
    FROM pairs
    WHERE epoch(after_time) - epoch(before_time) <= 7 * 3600
)
SELECT
    location_name,
    capture_datetime_utc,
    to_timestamp(second) AS valid_datetime_utc,
    round(
        celsius + (
            next_celsius - celsius
        ) * (second - epoch(before_time)) / (epoch(after_time) - epoch(before_time)),
        9
    ) AS filled_celsius,
    before_time,
    after_time
FROM hours
WHERE second < epoch(after_time)
