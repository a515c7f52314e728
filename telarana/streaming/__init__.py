"""Structured Streaming jobs over the capture log."""
