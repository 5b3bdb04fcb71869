-- Readings made a day or more ahead, next to what was said on the day itself.
SELECT
    location_name,
    forecast.capture_datetime_utc,
    valid_datetime_utc,
    forecast.lead_day,
    forecast.celsius AS forecast_celsius,
    outcome.celsius AS outcome_celsius
FROM ({{readings}}) AS forecast
JOIN ({{latest_readings}}) AS outcome USING (location_name, valid_datetime_utc)
WHERE forecast.lead_day >= 1 AND outcome.lead_day <= 0
