SELECT response_id, run_at, location_name, captured_at, file_name, file_digest
FROM ({{captures}})
WHERE response_id IN (SELECT response_id FROM ({{duplicate_flag}}) WHERE is_new)
