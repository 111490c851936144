"""Compact a table's small files into larger ones, leaving its rows and large files unchanged."""

import logging
import math
from typing import NamedTuple

from pyspark.sql import functions as F

from coldlake.lake.tables import Table
from coldlake.lake.versions import FILES, PatchRule

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 1024 * 1024

# Files at this fraction of the target size scan about as efficiently as full-size files.
MIN_FILL_RATIO = 0.25


class CompactionResult(NamedTuple):
    table_name: str
    files_before: int
    files_after: int


def compact(table: Table, target_bytes: int | None = None) -> CompactionResult:
    """Compact files that are well below the target size, if there are at least two.

    Other files are neither read nor moved, so the cost scales with the small appends. Only a live
    table with day or key patches is fully rewritten, which also merges those patches.

    Args:
        table: Any registered table. Readers see either the old files or the new ones, never a mix.
            A managed table's files stay in place, but Spark no longer manages them. Partitioned
            managed tables are rejected.
        target_bytes: Target file size. Defaults to ``TARGET_BYTES``.
    """
    target_bytes = target_bytes or TARGET_BYTES
    size_threshold = math.ceil(MIN_FILL_RATIO * target_bytes)
    small_file_size = F.when(F.col("size") < size_threshold, F.col("size"))
    stats_df = table.file_sizes().agg(
        F.count("*"), F.count(small_file_size), F.sum(small_file_size)
    )
    files_before, small_file_count, small_file_bytes = stats_df.first()
    if small_file_count < 2:
        return CompactionResult(table.name, files_before, files_before)

    # Read in small splits, then coalesce to one task per output file to avoid a shuffle.
    split_conf = {
        "spark.sql.files.maxPartitionBytes": size_threshold,
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.files.minPartitionNum": 1,
    }
    if small_file_count < files_before or table.lake.catalog.is_managed(table.name):
        table.adopt()
    if small_file_count < files_before and not table.newest().row_rule:
        small_files_df = table.read_files(split_conf).filter(
            F.col("_metadata.file_size") < size_threshold
        )
        compacted_df = small_files_df.drop("_metadata").coalesce(
            math.ceil(small_file_bytes / target_bytes)
        )
        table.patch(compacted_df, PatchRule(FILES, str(size_threshold)))
    else:
        total_bytes = (
            small_file_bytes
            if small_file_count == files_before
            else table.stored_bytes()
        )
        table.overwrite(
            table.read_with(split_conf).coalesce(math.ceil(total_bytes / target_bytes))
        )
    files_after = table.file_sizes().count()
    log.info(
        "compaction of %s found %d files and left %d",
        table.name,
        files_before,
        files_after,
    )
    return CompactionResult(table.name, files_before, files_after)
