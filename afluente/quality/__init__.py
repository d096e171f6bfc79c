"""Data quality checks and cleaning for staged files and merged tables."""
