"""Structured Streaming jobs over arriving pass dashboards."""
