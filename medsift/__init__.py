"""Drug safety analytics over adverse-event reports, as Spark batch and streaming jobs."""

__version__ = "0.1.0"
