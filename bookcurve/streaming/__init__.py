"""Structured Streaming jobs over the snapshot feed."""
