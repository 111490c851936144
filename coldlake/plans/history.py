"""Load the recommendation history from landing zone request logs into bronze and silver."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from coldlake.declared import HISTORY_BRONZE, HISTORY_SILVER, RECOMMENDATION_FIELDS
from coldlake.lake import Lake, Part, Table
from coldlake.lake.compaction import compact
from coldlake.lake.positions import current_position
from coldlake.operators.recommendations import to_silver
from coldlake.runtime import run_concurrently, repartition_if_small
from coldlake.sources.landing import Landing
from coldlake.streaming.requests import (
    extend_silver,
    stream_appended_rows,
    ingest_requests,
)

log = logging.getLogger(__name__)

# Parsing is slow relative to input size. With Spark's default of one task per core, one or two
# straggler tasks would leave all other cores idle for minutes.
_PARSING_TASKS_PER_CORE = 3


@dataclass(frozen=True)
class HistorySettings:
    """Settings for building silver and storing the history tables.

    Attributes:
        fields: The recommendation fields to keep in silver.
        any_root: Extract customer and request type from paths under a landing root of any depth.
        incremental: Transform only new bronze rows. After changing ``fields`` or ``any_root``,
            run once with this disabled to reprocess existing rows.
        target_file_bytes: The target file size when compacting both tables.
    """

    fields: Sequence[str] = RECOMMENDATION_FIELDS
    any_root: bool = False
    incremental: bool = False
    target_file_bytes: int | None = None


def refresh_history(
    lake: Lake,
    landing: Landing,
    run_time: datetime,
    settings: HistorySettings = HistorySettings(),
) -> list[Part]:
    """Ingest new request logs into bronze, update silver and compact both tables.

    Silver depends only on bronze, so a run interrupted between the two is safe to retry.
    Returns the parts appended to bronze.
    """
    bronze = lake.table(HISTORY_BRONZE)
    appended_parts = ingest_requests(bronze, landing, run_time)
    silver = (catch_up_silver if settings.incremental else rebuild_silver)(
        lake, settings
    )
    tables = [bronze, silver]
    run_concurrently(
        lake.spark, lambda table: compact(table, settings.target_file_bytes), tables
    )
    return appended_parts


def rebuild_silver(lake: Lake, settings: HistorySettings = HistorySettings()) -> Table:
    """Overwrite the silver table with a full rebuild from bronze, and return it.

    Fields that are no longer declared remain in the nested column as nulls.
    """
    bronze = lake.table(HISTORY_BRONZE)
    silver = lake.table(HISTORY_SILVER, "silver")
    num_tasks = _PARSING_TASKS_PER_CORE * lake.spark.sparkContext.defaultParallelism
    requests_df = repartition_if_small(
        bronze.read_with({"spark.sql.files.minPartitionNum": num_tasks})
    )
    silver_df = to_silver(requests_df, settings.fields, settings.any_root)
    silver.overwrite(silver_df, built_from=current_position(bronze))
    log.info("rebuilt %s", silver.name)
    return silver


def catch_up_silver(lake: Lake, settings: HistorySettings = HistorySettings()) -> Table:
    """Load bronze rows added since the last rebuild or catch-up into silver, and return the table.

    The result matches a full rebuild, and the two can be interleaved in any order. Falls back to a
    full rebuild if silver has never been rebuilt, since the requests it contains are unknown.
    """
    bronze = lake.table(HISTORY_BRONZE)
    silver = lake.table(HISTORY_SILVER, "silver")
    built_from = silver.built_from()
    if not built_from:
        return rebuild_silver(lake, settings)
    extend_silver(
        silver,
        stream_appended_rows(bronze, after=built_from),
        settings.fields,
        settings.any_root,
    )
    return silver
