"""Reload request files overwritten after ingestion, which reads each path only once."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.declared import HISTORY_BRONZE, HISTORY_SILVER
from coldlake.functions.times import to_utc
from coldlake.lake import Lake, Table
from coldlake.operators.joins import lookup_join
from coldlake.operators.recommendations import to_silver
from coldlake.operators.schemas import conform_to_schema
from coldlake.plans.history import HistorySettings, catch_up_silver
from coldlake.runtime import materialize, scratch_scope
from coldlake.sources.landing import Landing, explode_lines
from coldlake.streaming.requests import parse_request_lines

log = logging.getLogger(__name__)

_PATH_COLUMN = "input_file_name"


def reload_rewritten(
    lake: Lake,
    landing: Landing,
    run_time: datetime,
    settings: HistorySettings = HistorySettings(),
) -> DataFrame:
    """Replace the rows of rewritten files in bronze and silver, and return those files' paths.

    A file counts as rewritten if it was modified after its latest load and no later than
    ``run_time``. Its current lines replace all previously loaded rows, even if it is now empty.
    Each table is overwritten once, atomically, and only if a file was rewritten. New files are
    left to regular ingestion.

    Pending files are detected from bronze, so it is written last to make the reload safe to retry.
    """
    bronze = lake.table(HISTORY_BRONZE)
    silver = catch_up_silver(lake, settings)
    by_path = bronze.read().groupBy(F.col(_PATH_COLUMN).alias("path"))
    last_loads_df = by_path.agg(F.max("processed_time").alias("loaded"))
    files_df = landing.listing().filter(F.col("modified_time") <= to_utc(run_time))
    rewritten_df = materialize(
        files_df.join(last_loads_df, "path").filter("modified_time > loaded")
    )
    paths_df = rewritten_df.select(F.col("path").alias(_PATH_COLUMN)).distinct()
    if file_count := paths_df.count():
        with scratch_scope(lake.spark):
            # A landing table may contain multiple versions of the same path.
            latest_version = F.max_by(F.struct(*files_df.columns), "modified_time")
            latest_files_df = (
                rewritten_df.groupBy("path")
                .agg(latest_version.alias("file"))
                .select("file.*")
            )
            requests_df = materialize(
                parse_request_lines(
                    explode_lines(landing.read(materialize(latest_files_df))), run_time
                )
            )
            stale_paths_df = materialize(paths_df)
            _replace(
                silver,
                stale_paths_df,
                to_silver(requests_df, settings.fields, settings.any_root),
            )
            _replace(bronze, stale_paths_df, requests_df)
    log.info("reloaded %d request files", file_count)
    return paths_df


def build_reload_report(lake: Lake, reloaded_paths_df: DataFrame) -> DataFrame:
    """Return the row count and latest timestamp per layer for each bronze or reloaded path."""

    def summarize_layer(
        name: str, count_alias: str, time_col: str, time_alias: str
    ) -> DataFrame:
        by_path = lake.catalog.read(name).groupBy(_PATH_COLUMN)
        return by_path.agg(
            F.count("*").alias(count_alias), F.max(time_col).alias(time_alias)
        )

    return (
        summarize_layer(HISTORY_BRONZE, "bronze", "processed_time", "last_processed")
        .join(
            reloaded_paths_df.withColumn("reloaded", F.lit(True)), _PATH_COLUMN, "full"
        )
        .join(
            summarize_layer(HISTORY_SILVER, "silver", "timestamp", "last_requested"),
            _PATH_COLUMN,
            "left",
        )
        .select(
            _PATH_COLUMN,
            F.isnotnull("reloaded").alias("reloaded"),
            F.zeroifnull("bronze").alias("bronze_rows"),
            F.zeroifnull("silver").alias("silver_rows"),
            "last_processed",
            "last_requested",
        )
    )


def _replace(table: Table, paths_df: DataFrame, replacement_df: DataFrame) -> None:
    unchanged_df = lookup_join(table.read(), paths_df, [_PATH_COLUMN], "left_anti")
    table.overwrite(
        unchanged_df.unionByName(conform_to_schema(replacement_df, unchanged_df.schema))
    )
