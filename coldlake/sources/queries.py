"""Pagination and id range queries over the tables in an export."""

from pyspark.sql import DataFrame, SparkSession

from coldlake.declared import UPSERTED_TABLES
from coldlake.operators.text import cast_to_strings
from coldlake.operators.unions import union_with_labels
from coldlake.sources import paging
from coldlake.sources.changes import ChangeWindow
from coldlake.sources.export import EXPORT_DATE, NIGHTLY_WINDOW, Export


def incremental_page(
    spark: SparkSession,
    data_dir: str,
    table: str = "carrier_ziptable",
    window: ChangeWindow = ChangeWindow(EXPORT_DATE),
    size: int = paging.PAGE_SIZE,
) -> DataFrame:
    """Return a page of recently changed rows by numeric id, as strings (default: transit times)."""
    return cast_to_strings(
        paging.get_page(Export(spark, data_dir).table(f"src_{table}"), window, size)
    )


def incremental_scan(
    spark: SparkSession, data_dir: str, window: ChangeWindow = NIGHTLY_WINDOW
) -> DataFrame:
    """Return all orders in the nightly upsert window as strings, in one unpaginated scan."""
    return cast_to_strings(window.rows_of(Export(spark, data_dir).table("src_orders")))


def keyset_page_bounds(
    spark: SparkSession, data_dir: str, window: ChangeWindow = NIGHTLY_WINDOW
) -> DataFrame:
    """Return page bounds at three page sizes, so the nightly upserts can be tracked and resumed."""
    export = Export(spark, data_dir)
    tables = {name: export.table(f"src_{name}") for name in UPSERTED_TABLES}
    return paging.compute_page_bounds(tables, window, sizes=(500, 10_000, 300_000))


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum id of each upserted table, in both the source and bronze."""
    export = Export(spark, data_dir)
    table_names = [
        f"{layer}_{name}" for layer in ("src", "bronze") for name in UPSERTED_TABLES
    ]
    return union_with_labels(
        {name: paging.get_high_water_mark(export.table(name)) for name in table_names}
    )


def approx_scan_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids that split each large source table into 16 balanced ranges for parallel reads."""
    export = Export(spark, data_dir)
    table_names = ("src_orders", "src_carrier_ziptable", "src_shipments")
    return paging.compute_split_points(
        {name: export.table(name) for name in table_names}, ranges=16
    )
