"""Stream recommendation requests from the landing zone to bronze, and from bronze to silver."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.declared import RECOMMENDATION_FIELDS, REQUEST_COLUMNS, REQUEST_GLOB
from coldlake.functions.evaluation import evaluate_once
from coldlake.functions.json import get_member, members
from coldlake.functions.times import to_utc
from coldlake.lake import Part, Table
from coldlake.lake.catalog import partition_columns
from coldlake.lake.loaded_paths import filter_new_files
from coldlake.lake.positions import files_after, external_folder_after, written_after
from coldlake.operators.recommendations import to_silver
from coldlake.sources.landing import Landing
from coldlake.sources.streams import read_parquet_stream
from coldlake.streaming.runner import append_stream


def ingest_requests(
    bronze_table: Table, landing: Landing, run_time: datetime
) -> list[Part]:
    """Append new request logs to bronze, with their source path and the run timestamp.

    Each path is loaded once, even if its file is rewritten. The checkpoint prevents rereading a
    file, and paths are also checked against bronze, which may hold rows that predate the checkpoint.
    """

    def parse_batch(lines_df: DataFrame) -> DataFrame:
        if bronze_table.exists():
            lines_df = filter_new_files(lines_df, bronze_table)
        return parse_request_lines(lines_df, run_time)

    stream_df = landing.stream(REQUEST_GLOB, bronze_table.checkpoint)
    appended_parts = append_stream(bronze_table, stream_df, parse_batch)
    if not bronze_table.exists():
        bronze_table.create(parse_request_lines(stream_df, run_time).schema)
    return appended_parts


def parse_request_lines(lines_df: DataFrame, run_time: datetime) -> DataFrame:
    """Parse each JSON line into a bronze row. Unknown keys are dropped; non-objects yield nulls."""
    return lines_df.select(
        "path", evaluate_once(members(F.col("line"))).alias("members")
    ).select(
        *[get_member(F.col("members"), key).alias(key) for key in REQUEST_COLUMNS],
        F.col("path").alias("input_file_name"),
        F.lit(to_utc(run_time)).alias("processed_time"),
    )


def stream_appended_rows(table: Table, after: str) -> DataFrame:
    """Stream the rows added after a position in an append-only (possibly compacted) table.

    Files up to that position are skipped without being opened.
    """
    spark, schema = table.spark, table.read().schema
    stream_df = read_parquet_stream(spark, files_after(table, after), schema).filter(
        written_after(after)
    )
    if external_folder := external_folder_after(table, after):
        nested = not partition_columns(spark, external_folder)
        return stream_df.unionByName(
            read_parquet_stream(spark, external_folder, schema, nested=nested)
        )
    return stream_df


def extend_silver(
    silver_table: Table,
    bronze_df: DataFrame,
    fields: Sequence[str] = RECOMMENDATION_FIELDS,
    any_root: bool = False,
) -> list[Part]:
    """Incrementally append recommendations from a bronze stream instead of rebuilding silver."""
    silver_df = to_silver(bronze_df, fields, any_root)
    appended_parts = append_stream(silver_table, silver_df)
    silver_table.create(silver_df.schema)
    return appended_parts
