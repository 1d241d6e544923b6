"""Data quality checks for exports, tables and feed deliveries."""
