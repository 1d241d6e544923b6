"""Batch jobs that keep folders, tables and result stores up to date."""
