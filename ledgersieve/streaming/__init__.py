"""Structured Streaming jobs that incrementally update stored tables as transfers and alerts arrive."""
