"""Data quality checks for cleansed tables and reports on how cleansing changed the raw data."""
