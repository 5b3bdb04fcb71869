"""Ingest provider responses into the raw zone and the ingestion log."""
