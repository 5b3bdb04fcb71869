SELECT * FROM ingestion_log
WHERE meta_created_at >= (SELECT min(run_at) FROM fetch_responses) - INTERVAL 24 HOURS
