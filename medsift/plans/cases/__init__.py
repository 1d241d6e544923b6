"""Case-level analysis: versioning, deduplication and sampling."""
