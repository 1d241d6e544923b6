"""The report frame and the eleven batch indicators."""
