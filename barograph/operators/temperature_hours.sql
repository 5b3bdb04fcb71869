-- The positions of each raw object that the load turns into curated rows.
SELECT * FROM ({{document_hours}}) WHERE position < temperature_row_count
