SELECT object_key, 's3a://forecasts/' || object_key AS raw_object_uri, raw_object_key
FROM ({{parsed_objects}})
