"""Stored tables that are initialized from the history and updated incrementally from the feed."""
