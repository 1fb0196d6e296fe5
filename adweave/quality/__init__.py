"""Data quality checks for raw and unified tables."""
