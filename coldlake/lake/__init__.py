"""Storage layer for job output: Parquet folders registered as external Spark catalog tables."""

from coldlake.lake.tables import Lake, Part, Table, scratch_lake

__all__ = ["Lake", "Part", "Table", "scratch_lake"]
