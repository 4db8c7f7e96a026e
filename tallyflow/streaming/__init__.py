"""Structured Streaming sinks and end-to-end jobs."""
