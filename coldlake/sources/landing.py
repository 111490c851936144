"""Readers for the JSON log landing zone, stored as a folder or as a table with one row per file.

Both return the same lines, so every job runs on either. Lines end with LF, CR or CRLF, and blank
lines (only spaces and tabs) are skipped.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldlake.declared import ALL_FEEDS
from coldlake.files import FileSystemClient
from coldlake.functions.paths import (
    day_folder,
    feed_from_path,
    glob_pushdown_filter,
    build_folder_pattern,
    matches_glob,
    may_match_glob,
    read_day_folder,
)
from coldlake.runtime import materialize, scratch_scope, repartition_if_small
from coldlake.sources.listing import LISTING_SCHEMA, list_files, with_content
from coldlake.sources.streams import (
    FILES_PER_BATCH,
    create_file_stream_reader,
    read_parquet_stream,
)

FILE_SCHEMA = "path string, modified_time timestamp, content string"
LINE_SCHEMA = "path string, modified_time timestamp, line string"
# Partition columns of a table written by ``pack_landing``.
PACKED_SCHEMA = "packed_in_run int, feed string, folder_date date"


class Landing(Protocol):
    """Read interface for landing zone files. Globs are relative to the landing root."""

    def listing(self) -> DataFrame:
        """List every file's ``path`` and ``modified_time`` without reading its content."""

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Read the files in a subset of ``listing`` as ``FILE_SCHEMA`` rows."""

    def files(self) -> DataFrame:
        """Read all files as ``FILE_SCHEMA`` rows."""

    def lines(self, *globs: str) -> DataFrame:
        """Read matching files as ``LINE_SCHEMA`` rows. The result is empty if no file matches."""

    def stream(self, glob: str, checkpoint: str) -> DataFrame:
        """Return a streaming version of ``lines`` for the query with this checkpoint folder."""


@dataclass(frozen=True)
class LandingTable:
    """A landing zone stored as an append-only Parquet table with one row per file.

    This suits very large landing zones, since jobs do not have to list and open each log file. If
    the table was written by ``pack_landing``, reads are pruned to the requested feeds and dates.
    """

    spark: SparkSession
    path: str
    files_per_batch: int = FILES_PER_BATCH

    def runs(self) -> list[int]:
        """Return the ids of the ``pack_landing`` runs that have written to this table."""
        partitions = (
            name.partition("=")
            for name in FileSystemClient(self.spark).names_in(self.path)
        )
        return [
            int(run_id) for column, _, run_id in partitions if column == "packed_in_run"
        ]

    def stored(self) -> DataFrame:
        """Read the underlying table, including the ``PACKED_SCHEMA`` columns if present."""
        schema = f"{FILE_SCHEMA}, {PACKED_SCHEMA}" if self.runs() else FILE_SCHEMA
        return self.spark.read.schema(schema).parquet(self.path)

    def listing(self) -> DataFrame:
        return self.stored().select("path", "modified_time")

    def read(self, listing_df: DataFrame) -> DataFrame:
        return self.files().join(listing_df, ["path", "modified_time"], "left_semi")

    def files(self) -> DataFrame:
        return repartition_if_small(self.stored()).select(
            "path", "modified_time", "content"
        )

    def lines(self, *globs: str) -> DataFrame:
        return _read_matching_lines(repartition_if_small(self.stored()), globs)

    def stream(self, glob: str, checkpoint: str) -> DataFrame:
        files = read_parquet_stream(
            self.spark, self.path, self.stored().schema, self.files_per_batch
        )
        return _read_matching_lines(files, [glob])


@dataclass(frozen=True)
class LandingFolder:
    """A landing zone folder whose files, of any name or size, are listed and read by Spark tasks.

    Attributes:
        listed_days: If set, a feed's stream lists only these dates, since listing years of daily
            folders can cost more than reading one night's files. Late-arriving files in other
            dates' folders are picked up by the next run without this setting.
        known_as: Path prefix to use instead of the root, for a mounted or copied landing zone.
            The rest of each path is the file's URL-encoded path relative to the root.
    """

    spark: SparkSession
    root: str
    files_per_batch: int = FILES_PER_BATCH
    listed_days: Sequence[date] = ()
    known_as: str | None = None

    def listing(self, *globs: str) -> DataFrame:
        """List matching files (all by default) as ``LISTING_SCHEMA`` rows without opening them."""
        if globs:
            path_filter = glob_pushdown_filter(globs, ALL_FEEDS.values()).match
            listing_df = list_files(self.spark, self._uri(), path_filter)
        else:
            listing_df = list_files(self.spark, self._uri())
        prefix = (self.known_as or self._uri()).rstrip("/")
        listing_df = listing_df.withColumn(
            "path", F.concat(F.lit(f"{prefix}/"), "path")
        )
        return (
            listing_df.filter(matches_glob(F.col("path"), *globs))
            if globs
            else listing_df
        )

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Repartition ``listing`` rows across all cores and read the files as ``FILE_SCHEMA``."""
        num_cores = self.spark.sparkContext.defaultParallelism
        return with_content(listing_df.repartition(num_cores, "path"), self._uri())

    def files(self) -> DataFrame:
        return self.read(self.listing())

    def lines(self, *globs: str) -> DataFrame:
        return _read_matching_lines(self.read(self.listing(*globs)), globs)

    def stream(self, glob: str, checkpoint: str) -> DataFrame:
        """Record files added since the last call in manifests, then stream from the manifests.

        Each Parquet manifest is one micro-batch. Spark therefore tracks only a few manifests per
        night, while previously seen file names are filtered out with an anti join.
        """
        manifest_dir = f"{checkpoint}/landed"
        globs = [build_folder_pattern(glob, day) for day in self.listed_days] or [glob]
        with scratch_scope(self.spark):
            self._note_new(self.listing(*globs), manifest_dir)
        listing_df = (
            create_file_stream_reader(self.spark, 1)
            .schema(LISTING_SCHEMA)
            .parquet(f"{manifest_dir}/names-*")
        )
        return _read_matching_lines(self.read(listing_df), [glob])

    def _note_new(self, listing_df: DataFrame, manifest_dir: str) -> None:
        fs = FileSystemClient(self.spark)
        if fs.last_match(f"{manifest_dir}/names-*"):
            seen_files = self.spark.read.schema("name string").parquet(
                f"{manifest_dir}/names-*"
            )
            listing_df = listing_df.join(seen_files, "name", "left_anti")
        new_files = materialize(listing_df)
        if num_batches := math.ceil(new_files.count() / self.files_per_batch):
            staging_dir = f"{fs.temporary_folder(manifest_dir, 'staging')}/names"
            writer = new_files.repartition(num_batches).write
            writer.option("maxRecordsPerFile", self.files_per_batch).parquet(
                staging_dir
            )
            fs.publish(staging_dir, f"{manifest_dir}/names-{uuid4().hex}")

    def _uri(self) -> str:
        return FileSystemClient(self.spark).qualified(self.root)


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode file contents into one ``LINE_SCHEMA`` row per non-blank line."""
    line = F.explode(split_lines(F.col("content"))).alias("line")
    return files.select("path", "modified_time", line).filter(~is_blank(F.col("line")))


def split_lines(content: Column) -> Column:
    """Split file content into lines, keeping blank lines and dropping line endings."""
    # Splitting on a single character is much faster because it bypasses the regex engine.
    regex_split = F.split(content, r"\r\n|[\r\n]")
    return F.when(content.contains("\r"), regex_split).otherwise(F.split(content, "\n"))


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) == ""


def _read_matching_lines(files: DataFrame, globs: Sequence[str]) -> DataFrame:
    path = F.col("path")
    if "feed" in files.columns:
        files = files.filter(reduce(or_, map(_build_partition_filter, globs)))
    return explode_lines(
        files.filter(may_match_glob(path, *globs) & matches_glob(path, *globs))
    )


def _build_partition_filter(glob: str) -> Column:
    """Build a partition filter by parsing the glob as a path. A null feed or date matches all."""
    feed = feed_from_path(F.lit(f"/{glob}"), ALL_FEEDS)
    folder_date = read_day_folder(day_folder(F.lit(glob)))
    matches_feed = feed.isNull() | (F.col("feed") == feed)
    return matches_feed & (folder_date.isNull() | (F.col("folder_date") == folder_date))
