"""Structured Streaming jobs that process incoming API responses."""
