"""Statistical models whose parameters are fitted to the reports."""
