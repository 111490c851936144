"""Entry point for updating the live tables derived from the request history and the failure feed."""

from pyspark.sql import DataFrame

from coldlake.declared import HISTORY_BRONZE
from coldlake.lake import Lake, Table
from coldlake.lake.positions import starting_position
from coldlake.runtime import run_concurrently, create_report_df
from coldlake.sources.landing import Landing
from coldlake.streaming.live_tables import (
    BEST_RECOMMENDATIONS_TABLE,
    FAILURE_COUNTS_TABLE,
    HOURLY_REQUESTS_TABLE,
    count_failures,
    count_hourly_requests,
    track_best_recommendations,
)
from coldlake.streaming.requests import stream_appended_rows


def update_live_tables(
    lake: Lake, landing: Landing, any_root: bool = False
) -> DataFrame:
    """Update the live tables concurrently with new data from bronze and the failure feed.

    Each table tracks its own progress, so only new input is read. Returns the row count per table.
    """
    bronze = lake.table(HISTORY_BRONZE)
    if not bronze.exists():
        raise ValueError(
            f"{HISTORY_BRONZE} does not exist; ingest the request logs first"
        )
    hourly = lake.table(HOURLY_REQUESTS_TABLE, "silver")
    best = lake.table(BEST_RECOMMENDATIONS_TABLE, "silver")
    failures = lake.table(FAILURE_COUNTS_TABLE, "silver")
    streams = {
        table: stream_appended_rows(bronze, starting_position(bronze, table))
        for table in (hourly, best)
    }
    jobs = {
        hourly: lambda: count_hourly_requests(hourly, streams[hourly], any_root),
        best: lambda: track_best_recommendations(best, streams[best], any_root),
        failures: lambda: count_failures(failures, landing),
    }

    def update_table(table: Table) -> tuple[str, int]:
        jobs[table]()
        return table.name, table.read().count()

    row_counts = run_concurrently(lake.spark, update_table, jobs)
    return create_report_df(
        lake.spark, row_counts, "table_name string, row_count bigint"
    )
