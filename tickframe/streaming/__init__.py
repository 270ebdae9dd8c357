"""Structured Streaming jobs with per-file incremental refresh."""
