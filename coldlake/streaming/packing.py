"""Compact a landing zone's many small files into a Parquet table with one row per file."""

from pyspark.sql import functions as F

from coldlake.declared import ALL_FEEDS, OTHER_FEED
from coldlake.files import FileSystemClient
from coldlake.functions.paths import day_folder, feed_from_path, read_day_folder
from coldlake.sources.landing import LandingFolder, LandingTable


def pack_landing(folder: LandingFolder, table: LandingTable) -> None:
    """Append each new file to the table exactly once, regardless of its name, location or content.

    Every job that reads the folder has to list it and open each file. Compaction pays that cost
    once, so jobs read a few large files, pruned to the feed and date partitions they need.
    Modification times are truncated to seconds, which all storage systems support. A single rename
    publishes a run's output, so an interrupted run adds nothing. The source folder is not modified.
    """
    fs = FileSystemClient(table.spark)
    path_col = F.col("path")
    existing_runs = table.runs()
    listing_df = folder.listing()
    if existing_runs:
        listing_df = listing_df.join(table.stored().select("path"), "path", "left_anti")
    partition_cols = {
        "feed": F.coalesce(feed_from_path(path_col, ALL_FEEDS), F.lit(OTHER_FEED)),
        "folder_date": read_day_folder(day_folder(path_col)),
    }
    truncated_mtime = F.timestamp_seconds(F.unix_seconds("modified_time"))
    files_df = folder.read(listing_df).withColumns(
        {"modified_time": truncated_mtime, **partition_cols}
    )
    staging_path = f"{fs.temporary_folder(f'{table.path}/_staging', 'run')}/files"
    files_df.hint("rebalance", *partition_cols).write.partitionBy(
        *partition_cols
    ).parquet(staging_path, compression="zstd")
    fs.publish(
        staging_path, f"{table.path}/packed_in_run={max(existing_runs, default=0) + 1}"
    )
