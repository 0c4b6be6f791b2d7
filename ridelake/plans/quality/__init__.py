"""Data quality checks and monitoring of ingested and rejected data."""
