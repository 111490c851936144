"""Data quality checks for load inputs, skipped records and silent data loss."""
