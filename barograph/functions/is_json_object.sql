-- Whether json_text is one JSON object.
CASE WHEN json_valid(json_text) THEN json_type(json_text) = 'OBJECT' ELSE false END
