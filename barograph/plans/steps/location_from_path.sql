SELECT object_key, location_name FROM ({{parsed_objects}})
