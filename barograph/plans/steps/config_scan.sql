SELECT location_name, {{location_settings}} FROM ingestion_config
