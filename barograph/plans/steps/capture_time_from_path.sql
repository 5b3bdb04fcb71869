SELECT object_key, capture_datetime_utc FROM ({{parsed_objects}})
