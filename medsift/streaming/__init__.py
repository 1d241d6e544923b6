"""Structured Streaming jobs over incoming reports."""
