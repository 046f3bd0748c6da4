"""Structured Streaming jobs that keep histories, the sales fact and feed statistics
up to date as raw loads arrive."""
