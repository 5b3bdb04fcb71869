"""Maintain the config table of locations to fetch by applying submitted changes."""
