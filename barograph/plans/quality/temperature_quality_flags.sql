WITH readings AS MATERIALIZED ({{readings}}),
breaks AS (
    SELECT
        *,
        coalesce(
            celsius <> lag(celsius) OVER series
                OR valid_datetime_utc <> lag(valid_datetime_utc) OVER series + INTERVAL 1 HOUR,
            true
        ) AS is_break
    FROM readings
    WINDOW series AS (PARTITION BY location_name, capture_datetime_utc ORDER BY valid_datetime_utc)
), runs AS (
    SELECT
        *,
        sum(is_break::INT) OVER (
            PARTITION BY location_name, capture_datetime_utc ORDER BY valid_datetime_utc
        ) AS run
    FROM breaks
), flagged AS (
    SELECT *, 'range' AS flag FROM readings WHERE celsius < -90 OR celsius > 60
    UNION ALL BY NAME
    SELECT here.*, 'spike' AS flag
    FROM readings AS here
    JOIN readings AS earlier USING (location_name, capture_datetime_utc)
    JOIN readings AS later USING (location_name, capture_datetime_utc)
    WHERE earlier.lead_seconds = here.lead_seconds - 3600
        AND later.lead_seconds = here.lead_seconds + 3600
        AND round(greatest(
            here.celsius - greatest(earlier.celsius, later.celsius),
            least(earlier.celsius, later.celsius) - here.celsius
        ), 9) > 10
    UNION ALL BY NAME
    SELECT *, 'stuck' AS flag FROM runs
    QUALIFY count(*) OVER (PARTITION BY location_name, capture_datetime_utc, run) >= 12
)
SELECT
    location_name,
    capture_datetime_utc,
    valid_datetime_utc,
    flag,
    celsius AS temperature_2m_celsius
FROM flagged
