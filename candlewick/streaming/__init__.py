"""Structured Streaming queries over the bar topic."""
