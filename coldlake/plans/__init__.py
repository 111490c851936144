"""Batch jobs that load the lakehouse, and the nightly run that orchestrates them."""
