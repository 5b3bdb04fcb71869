"""Data sources and sinks: providers, the raw zone, and stored tables."""
