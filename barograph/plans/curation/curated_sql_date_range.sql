SELECT
    location_name,
    try(make_date(valid_year, valid_month, valid_day)) AS valid_date,
    count(*) AS row_count,
    count(DISTINCT capture_datetime_utc) AS captures,
    min(temperature_2m_celsius) FILTER (isfinite(temperature_2m_celsius)) AS min_celsius,
    max(temperature_2m_celsius) FILTER (isfinite(temperature_2m_celsius)) AS max_celsius
FROM curated_forecasts
WHERE valid_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-02'
GROUP BY ALL
