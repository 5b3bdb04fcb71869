SELECT
    forecast.lead_day,
    count(*) AS pairs,
    round(avg(abs(forecast_celsius - outcome_celsius)), 9) AS forecast_mae,
    round(avg(abs(celsius - outcome_celsius)), 9) AS baseline_mae,
    round(
        1 - avg(
            abs(forecast_celsius - outcome_celsius)
        ) / nullif(avg(abs(celsius - outcome_celsius)), 0), 9
    )
        AS skill
FROM ({{verified_forecasts}}) AS forecast
JOIN ({{latest_readings}}) AS baseline
    ON baseline.location_name = forecast.location_name
    AND epoch(baseline.valid_datetime_utc)
        = epoch(forecast.valid_datetime_utc) - (forecast.lead_day + 1) * 86400
WHERE baseline.lead_day <= 0
GROUP BY ALL
