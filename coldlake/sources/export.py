"""A folder of Parquet tables that serves as a snapshot of the whole platform.

``source_catalog`` and ``src_<table>`` hold the database, ``landing_files`` holds the landing zone,
and ``bronze_<table>`` holds a lakehouse table written by earlier runs. Each is a file or folder
named ``<name>.parquet``. The functions in the ``queries`` modules run jobs on such an export.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldlake.declared import (
    HISTORY_BRONZE,
    NIGHTLY_DAYS_BACK,
    SOURCE_SCHEMA,
    SOURCE_SCHEMA_ID,
)
from coldlake.files import FileSystemClient
from coldlake.lake import Lake, scratch_lake
from coldlake.runtime import repartition_if_small
from coldlake.sources.changes import ChangeWindow
from coldlake.sources.landing import LandingTable
from coldlake.sources.streams import read_parquet_stream

# Assumed export timestamp, unless a query is given another run time or date.
EXPORT_TIME = datetime(2022, 9, 30, 18, tzinfo=UTC)
EXPORT_DATE = EXPORT_TIME.date()

# Change window for the nightly upserts on the export date.
NIGHTLY_WINDOW = ChangeWindow(EXPORT_DATE, NIGHTLY_DAYS_BACK)


@dataclass(frozen=True)
class Export:
    """Reader for the tables in an export. Also implements ``Source`` for the load jobs."""

    spark: SparkSession
    folder: str
    schema: str = SOURCE_SCHEMA
    schema_id: int = SOURCE_SCHEMA_ID

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        return read_parquet_stream(self.spark, self.path(name))

    def landing(self) -> LandingTable:
        return LandingTable(self.spark, self.path("landing_files"))

    def history(self) -> DataFrame:
        """Read the bronze requests, repartitioned for parsing if the table is small."""
        return repartition_if_small(self.table("bronze_requests"))

    def lake(self, *names: str) -> Lake:
        """Create a scratch lake with the named exported bronze tables registered in place."""
        lake = scratch_lake(self.spark)
        for name in names:
            export_name = (
                "bronze_requests" if name == HISTORY_BRONZE else f"bronze_{name}"
            )
            lake.catalog.register(name, lake.files.qualified(self.path(export_name)))
        return lake

    def tables(self) -> DataFrame:
        catalog = self.table("source_catalog")
        return catalog.filter(F.col("schema_id") == self.schema_id).select("name")

    def read(self, name: str, window: ChangeWindow | None = None) -> DataFrame | None:
        if not FileSystemClient(self.spark).exists(self.path(f"src_{name}")):
            return None
        df = self.table(f"src_{name}")
        return window.rows_of(df) if window else df
