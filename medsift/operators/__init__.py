"""Analyses implemented as DataFrame transformations, independent of sources and sinks."""
