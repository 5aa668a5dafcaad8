"""Data quality checks for dropped, duplicated or incorrect report data."""
