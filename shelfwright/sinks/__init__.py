"""Sinks that never overwrite existing data or expose partial writes to readers."""
