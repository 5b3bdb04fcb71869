SELECT response_id, payload FROM ({{good_documents}})
