SELECT
    location_name,
    lead_day,
    count(*) AS pairs,
    round(avg(forecast_celsius - outcome_celsius), 9) AS bias,
    round(avg(abs(forecast_celsius - outcome_celsius)), 9) AS mae,
    round(sqrt(avg(pow(forecast_celsius - outcome_celsius, 2))), 9) AS rmse
FROM ({{verified_forecasts}})
GROUP BY ALL
