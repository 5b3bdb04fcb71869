"""Column expressions for timestamps, object keys, JSON, numbers and spherical geometry."""
