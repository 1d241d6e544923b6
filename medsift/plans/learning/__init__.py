"""Models trained on historical reports."""
