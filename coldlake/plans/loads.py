"""Discover the tables in the source schema and load each by snapshot or upsert."""

import hashlib
import logging
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.declared import (
    DEFAULT_DATABASE,
    NIGHTLY_DAYS_BACK,
    RETIRED_TABLES,
    UPSERTED_TABLES,
)
from coldlake.lake import Lake
from coldlake.plans.snapshots import COLUMN_RULES, ColumnRules, load_snapshot
from coldlake.plans.upserts import load_changes, load_differences
from coldlake.runtime import run_concurrently, create_report_df
from coldlake.sources.changes import ChangeWindow, Source

log = logging.getLogger(__name__)

# Load mode by case-sensitive table name. Unlisted tables default to snapshot.
LOAD_MODES = dict.fromkeys(RETIRED_TABLES, "skip") | dict.fromkeys(
    UPSERTED_TABLES, "upsert"
)

REPORT_SCHEMA = (
    "table_name string, mode string, rows_in bigint, rows_out bigint, status string"
)


class LoadResult(NamedTuple):
    """Result of loading one source table, with the rows loaded and the target's final row count."""

    table_name: str
    mode: str
    rows_in: int
    rows_out: int
    status: str


def build_load_plan(source: Source, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Return the loads a run would perform, using only the source catalog."""
    mode_map = F.map_from_arrays(
        F.lit(list(LOAD_MODES)), F.lit(list(LOAD_MODES.values()))
    )
    plan_df = source.tables().select(
        F.concat(F.lit(f"{source.schema}."), "name").alias("table_name"),
        F.col("name").alias("output_folder"),
        F.lit(database).alias("output_database"),
        F.coalesce(mode_map[F.col("name")], F.lit("snapshot")).alias("mode"),
    )
    return plan_df.filter("mode != 'skip'")


def load_tables(
    lake: Lake,
    source: Source,
    run_date: date,
    tables: Sequence[str] | None = None,
    days_back: int = NIGHTLY_DAYS_BACK,
    rules: ColumnRules = COLUMN_RULES,
    max_workers: int = 8,
    repair: bool = False,
) -> DataFrame:
    """Load the given source tables (default: all) concurrently and return one report row each.

    The status is ``skipped`` for a retired table, which is never read, ``empty`` if no rows were
    loaded, and ``loaded`` otherwise. Loads are idempotent, even after an interrupted run. With
    ``repair``, upserts ignore the lookback window and merge every row missing or stale in bronze.
    """
    target_names = resolve_target_names([*list_source_tables(source), *(tables or ())])
    window = ChangeWindow(run_date, days_back)
    load_upsert = load_differences if repair else load_changes

    def load_table(name: str) -> LoadResult:
        full_name = f"{source.schema}.{name}"
        mode = LOAD_MODES.get(name, "snapshot")
        if mode == "skip":
            return LoadResult(full_name, mode, 0, 0, "skipped")
        target = lake.table(target_names[name], "bronze")
        if mode == "upsert":
            rows_in = load_upsert(target, source, name, window)
        else:
            rows_in = load_snapshot(target, source, name, rules)
        rows_out = target.read().count() if target.exists() else 0
        log.info(
            "%s of %s took %d rows; its target holds %d",
            mode,
            full_name,
            rows_in,
            rows_out,
        )
        return LoadResult(
            full_name, mode, rows_in, rows_out, "loaded" if rows_in else "empty"
        )

    names = target_names if tables is None else dict.fromkeys(tables)
    return create_report_df(
        lake.spark,
        run_concurrently(lake.spark, load_table, names, max_workers),
        REPORT_SCHEMA,
    )


def list_source_tables(source: Source) -> list[str]:
    """Return the names of all source tables."""
    return [table.name for table in source.tables().collect()]


def resolve_target_names(names: Iterable[str]) -> dict[str, str]:
    """Map each source table name to its lakehouse name, which is usually the same.

    Spark's catalog is case-insensitive and allows only word characters. Invalid or colliding
    names are sanitized and suffixed with a hash of the original name.
    """
    names = dict.fromkeys(names)
    name_counts = Counter(name.lower() for name in {*names, *LOAD_MODES})

    def resolve_name(name: str) -> str:
        sanitized = re.sub(r"\W", "_", name, flags=re.ASCII)
        if (
            name
            and sanitized == name
            and (name == name.lower() or name_counts[name.lower()] == 1)
        ):
            return name
        return f"{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"

    return {name: resolve_name(name) for name in names}
