"""Catalog maintenance: register folders and drop retired tables without modifying data files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from coldlake.declared import RETIRED_TABLES
from coldlake.lake import Lake
from coldlake.lake.catalog import read_folder
from coldlake.runtime import run_concurrently, create_report_df


def register_folders(lake: Lake, folders: Iterable[tuple[str, str]]) -> DataFrame:
    """Register each (name, Parquet folder) pair in order, skipping names that already exist.

    Returns one row per attempt with a ``created`` flag and the table's row and column counts.
    """

    def register_folder(name: str, folder: str) -> tuple:
        created = lake.catalog.register(name, lake.files.qualified(folder))
        df = lake.catalog.read(name)
        return name, created, df.count(), len(df.columns)

    return create_report_df(
        lake.spark,
        [
            (attempt, *register_folder(*entry))
            for attempt, entry in enumerate(folders, start=1)
        ],
        "attempt int, table_name string, created boolean, row_count bigint, column_count int",
    )


def drop_retired(lake: Lake) -> list[str]:
    """Drop retired tables from the catalog, keeping their files, and return the dropped names."""
    return [name for name in RETIRED_TABLES if lake.catalog.unregister(name)]


def drop_retired_with_report(lake: Lake) -> DataFrame:
    """Run ``drop_retired`` and report each registered or retired table's status and row count."""
    catalog = lake.catalog
    tables_before = {name: catalog.read(name) for name in catalog.names()}
    locations = {
        name: catalog.location(name) for name in [*tables_before, *RETIRED_TABLES]
    }
    drop_retired(lake)

    def build_report_row(name: str) -> tuple:
        if name not in tables_before:
            return name, False, catalog.has(name), None
        # A view has no single location, but its pre-drop DataFrame still references its files.
        df = (
            read_folder(lake.spark, locations[name])
            if locations[name]
            else tables_before[name]
        )
        return name, True, catalog.has(name), df.count()

    return create_report_df(
        lake.spark,
        run_concurrently(lake.spark, build_report_row, locations),
        "table_name string, existed_before boolean, exists_after boolean, rows_in_folder bigint",
    )
