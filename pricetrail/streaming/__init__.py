"""Structured Streaming versions of the capture, enrich, count, dedupe, alert and load jobs."""
