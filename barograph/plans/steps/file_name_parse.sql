SELECT file_name, location_name, captured_at
FROM ingestion_log JOIN ({{log_archive_keys}}) USING (id)
