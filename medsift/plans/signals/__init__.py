"""Screening for associations between drugs and reactions."""
