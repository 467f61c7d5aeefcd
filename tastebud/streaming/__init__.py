"""Structured Streaming jobs over topic messages."""
