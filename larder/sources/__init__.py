"""Scans, loaders and sinks: raw tables, CSV extracts and published tables."""
