"""Breakdowns, rankings, trends and summaries of historical reports."""
