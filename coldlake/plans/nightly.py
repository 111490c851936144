"""Entry point for the nightly run that keeps the lakehouse up to date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.declared import NIGHTLY_DAYS_BACK
from coldlake.functions.times import to_utc
from coldlake.lake import Lake
from coldlake.operators.unions import union_with_labels
from coldlake.plans.history import HistorySettings, refresh_history
from coldlake.plans.loads import list_source_tables, load_tables, resolve_target_names
from coldlake.plans.registrations import drop_retired
from coldlake.plans.snapshots import get_column_rules
from coldlake.sources.changes import Source
from coldlake.sources.landing import Landing


@dataclass(frozen=True)
class RunSettings:
    """Settings for a nightly run.

    Attributes:
        run_time: Processing time for new request rows. Its UTC date anchors the lookback window.
        days_back: Upsert lookback window in days. Increase it after a missed run.
        tables: Source tables to load. Defaults to all tables in the source catalog.
        local_shipment_times: Store shipment offset timestamps as local wall-clock times.
        history: Settings for the recommendation history refresh.
    """

    run_time: datetime
    days_back: int = NIGHTLY_DAYS_BACK
    tables: Sequence[str] | None = None
    local_shipment_times: bool = False
    history: HistorySettings = HistorySettings()


def run_nightly(
    lake: Lake, source: Source, landing: Landing, settings: RunSettings
) -> DataFrame:
    """Drop retired tables, load the source tables and refresh the recommendation history.

    Every step is idempotent, so an interrupted run can simply be restarted. Returns the row and
    column counts of every table in the catalog after the run.
    """
    run_time = to_utc(settings.run_time)
    rules = get_column_rules(settings.local_shipment_times)
    drop_retired(lake)
    load_tables(
        lake, source, run_time.date(), settings.tables, settings.days_back, rules
    )
    refresh_history(lake, landing, run_time, settings.history)
    return build_table_inventory(lake, list_source_tables(source))


def build_table_inventory(lake: Lake, source_names: Sequence[str] = ()) -> DataFrame:
    """Return row and column counts per registered table, using source names for loaded tables."""
    source_by_target = {
        target.lower(): name
        for name, target in resolve_target_names(source_names).items()
    }

    def count_rows_and_columns(df: DataFrame) -> DataFrame:
        column_count = F.lit(len(df.columns))
        return df.agg(
            F.count("*").alias("row_count"), column_count.alias("column_count")
        )

    return union_with_labels(
        {
            source_by_target.get(name, name): count_rows_and_columns(
                lake.catalog.read(name)
            )
            for name in lake.catalog.names()
        }
    )
