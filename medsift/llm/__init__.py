"""Operators that prepare a text corpus for language model training. See this package's README.md.

Unless documented otherwise, every operator takes a DataFrame with ``doc_id`` and ``text``, ignores
other columns, and returns one row per input row.
"""
