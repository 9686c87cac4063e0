"""Structured Streaming jobs over the live readings feed."""
