"""Data quality checks for the fact table and its source feeds."""
