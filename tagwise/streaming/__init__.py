"""Structured Streaming jobs that tag requests as they arrive."""
