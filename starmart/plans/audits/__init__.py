"""Data quality checks for the raw extract and the stored star schema."""
