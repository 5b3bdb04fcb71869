SELECT response_id, strlen(payload) AS canonical_bytes, file_digest FROM ({{good_documents}})
