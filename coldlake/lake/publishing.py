"""Write derived tables: reports and findings to the gold layer, and rejected rows to quarantine."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from coldlake.lake.tables import Lake
from coldlake.runtime import run_concurrently, create_report_df

log = logging.getLogger(__name__)


def to_gold(lake: Lake, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a gold table and return the stored rows."""
    return lake.table(name, "gold").overwrite(rows)


def to_quarantine(lake: Lake, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a quarantine table and return the stored rows.

    Rejected rows are spread thinly across many tasks, so they are rebalanced to avoid small files.
    """
    return lake.table(name, "quarantine").overwrite(rows.hint("rebalance"))


def publish(
    lake: Lake,
    builders: Mapping[str, Callable[[], DataFrame]],
    write_table: Callable[[Lake, str, DataFrame], DataFrame] = to_gold,
) -> DataFrame:
    """Overwrite each named table with its builder's output, and return the row counts.

    Tables are written independently: one that fails keeps its data and does not block the others.
    """

    def publish_table(name: str) -> tuple[str, int]:
        row_count = write_table(lake, name, builders[name]()).count()
        log.info("published %s with %d rows", name, row_count)
        return name, row_count

    row_counts = run_concurrently(lake.spark, publish_table, builders)
    return create_report_df(
        lake.spark, row_counts, "table_name string, row_count bigint"
    )
