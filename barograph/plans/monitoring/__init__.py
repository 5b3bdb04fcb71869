"""Ingestion monitoring: API calls, outages, latency and data freshness."""
