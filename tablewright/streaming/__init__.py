"""Structured Streaming jobs that incrementally update normalized tables."""
