SELECT * EXCLUDE (captures) FROM ({{latest_forecast}})
