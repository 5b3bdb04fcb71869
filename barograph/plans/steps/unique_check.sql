SELECT location_name, count(DISTINCT submission_id) AS new_rows, count(DISTINCT id) AS stored_rows
FROM config_submissions LEFT JOIN ingestion_config USING (location_name)
WHERE location_name IS NOT NULL
GROUP BY location_name
HAVING new_rows + stored_rows > 1
