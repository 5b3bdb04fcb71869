-- The curated rows of all raw objects.
SELECT {{curated_columns}} FROM ({{temperature_hours}})
