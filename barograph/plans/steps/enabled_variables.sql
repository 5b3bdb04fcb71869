SELECT location_name, hourly FROM ({{request_plan}})
