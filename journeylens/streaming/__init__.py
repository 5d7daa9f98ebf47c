"""Structured Streaming jobs for live monitoring."""
