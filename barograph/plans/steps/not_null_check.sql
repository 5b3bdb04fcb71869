SELECT submission_id, column_name, rule FROM ({{config_violations}}) WHERE rule = 'required'
