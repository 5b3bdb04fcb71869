{{curate_all_variables}}
