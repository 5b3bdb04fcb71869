SELECT DISTINCT valid_datetime_utc, valid_year, valid_month, valid_day, valid_hour
FROM ({{temperature_hours}})
