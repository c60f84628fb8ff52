"""Data quality checks for models and health reports for the raw store."""
