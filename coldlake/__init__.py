"""Lakehouse ingestion, data quality checks and reports for a perishable goods shipping platform."""
