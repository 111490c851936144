"""Track which files a table has already ingested, without a full table scan on every load.

A manifest of distinct ``input_file_name`` values is stored in the table's latest version, organized
by folder month and day. It is built once per version and then updated incrementally from appends.
Because it is derived from stored rows, it never lists an unloaded file, even if a job fails midway.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.functions.paths import day_folder, read_day_folder
from coldlake.lake.tables import Table
from coldlake.operators.joins import lookup_join
from coldlake.runtime import materialize

_MANIFEST_SCHEMA = "path string, day int, parts int, month int"


def filter_new_files(lines_df: DataFrame, table: Table) -> DataFrame:
    """Return the lines whose ``path`` is not yet loaded. ``lines_df`` is evaluated several times.

    Only manifest entries for the incoming folder dates are scanned. The overlap is usually tiny,
    in which case the lines are filtered without a shuffle.
    """
    incoming_paths_df = lines_df.select("path").distinct()
    days = [day for (day,) in lines_df.select(_folder_day()).distinct().collect()]
    day_filter = F.col("month").isin([day // 100 for day in days]) & F.col("day").isin(
        days
    )
    manifest_df = (
        table.spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(_update_manifest(table))
        .filter(day_filter)
    )
    already_loaded_df = materialize(
        manifest_df.select("path").join(incoming_paths_df, "path", "left_semi")
    )
    return lookup_join(lines_df, already_loaded_df, ["path"], "left_anti")


def _update_manifest(table: Table) -> str:
    """Update the manifest and return its folder.

    Each update writes a ``parts=N`` partition, where N is the number of table parts indexed so far.
    """
    table.adopt()
    fs, version = table.lake.files, table.newest()
    manifest_folder = f"{version.folder}/_paths"
    indexed_count = max(
        (int(name.partition("=")[2]) for name in fs.names_in(manifest_folder)),
        default=0,
    )
    if unindexed_parts := [
        f"{version.folder}/{part}" for part in version.parts[indexed_count:]
    ]:
        reader = table.spark.read.schema("input_file_name string")
        source_df = reader.parquet(*unindexed_parts) if indexed_count else table.read()
        paths_df = source_df.select(F.col("input_file_name").alias("path")).distinct()
        manifest_df = paths_df.select("path", _folder_day()).selectExpr(
            "*", "int(day div 100) AS month"
        )
        staging_folder = (
            f"{fs.temporary_folder(f'{table.lake.root}/_staging', table.name)}/paths"
        )
        sorted_df = manifest_df.sortWithinPartitions("month", "day")
        sorted_df.write.partitionBy("month").parquet(staging_folder, compression="zstd")
        fs.publish(staging_folder, f"{manifest_folder}/parts={len(version.parts)}")
    return manifest_folder


def _folder_day() -> Column:
    """Return the path's folder date as a yyyyMMdd integer, or 0 if it has no valid date."""
    folder = day_folder(F.col("path"))
    date_key = F.when(
        read_day_folder(folder).isNotNull(), F.replace(folder, F.lit("/"))
    )
    return F.zeroifnull(date_key.try_cast("int")).alias("day")
