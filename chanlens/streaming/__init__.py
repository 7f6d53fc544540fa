"""Structured Streaming jobs over the web event stream."""
