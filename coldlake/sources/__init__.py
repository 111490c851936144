"""Data sources: the platform's database, its landing zone, or a Parquet export of both."""
