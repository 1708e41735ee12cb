"""Structured Streaming jobs that process the feeds continuously."""
