"""Entry point for loading the four API log feeds."""

from datetime import date

from pyspark.sql import DataFrame

from coldlake.declared import FAILURE_GLOB, SESSION_GLOB
from coldlake.lake import Lake
from coldlake.lake.compaction import compact
from coldlake.plans.shipment_info import SHIPMENT_INFO_TABLE, load_shipment_info
from coldlake.runtime import run_concurrently, create_report_df
from coldlake.sources.landing import Landing
from coldlake.streaming.feeds import (
    FAILURES_TABLE,
    SESSIONS_TABLE,
    ingest_with_schema_evolution,
)
from coldlake.streaming.store_syncs import (
    SAMPLE_DAY,
    STORE_SYNCS_TABLE,
    ingest_store_syncs,
)


def load_api_logs(
    lake: Lake,
    landing: Landing,
    run_date: date,
    backfill: bool = False,
    sample_day: date = SAMPLE_DAY,
) -> DataFrame:
    """Load and compact all API log tables concurrently.

    A failed feed does not block the others, and reruns are idempotent.

    Args:
        lake: The lake containing the target tables.
        landing: The landing zone containing the logs.
        run_date: Shipment-info logs are read for this date and the previous day.
        backfill: Read shipment-info logs for all dates instead.
        sample_day: The date of the store-sync logs used to infer the schema of a new table.

    Returns:
        One row per table, with ``rows_added`` by this call and the resulting ``row_count``.
    """
    jobs = {
        SHIPMENT_INFO_TABLE: lambda table: [
            load_shipment_info(table, landing, run_date, backfill)
        ],
        STORE_SYNCS_TABLE: lambda table: ingest_store_syncs(table, landing, sample_day),
        SESSIONS_TABLE: lambda table: ingest_with_schema_evolution(
            table, landing, SESSION_GLOB
        ),
        FAILURES_TABLE: lambda table: ingest_with_schema_evolution(
            table, landing, FAILURE_GLOB
        ),
    }

    def load_table(name: str) -> tuple[str, int, int]:
        table = lake.table(name)
        rows_added = sum(part.rows for part in jobs[name](table))
        compact(table)
        return name, rows_added, table.read().count()

    report_schema = "table_name string, rows_added bigint, row_count bigint"
    return create_report_df(
        lake.spark, run_concurrently(lake.spark, load_table, jobs), report_schema
    )
