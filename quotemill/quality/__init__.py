"""Data quality checks and audits for the feed and the tables built from it."""
