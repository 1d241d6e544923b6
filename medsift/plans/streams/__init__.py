"""Streaming jobs, run over the recorded feed."""
