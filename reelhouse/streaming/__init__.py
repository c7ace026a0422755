"""Structured Streaming jobs over delivered dump lines."""
