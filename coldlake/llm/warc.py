"""Store web pages as WARC files with deduplicated payloads, and read them back by URL or domain."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldlake.files import FileSystemClient
from coldlake.llm.batches import map_partitions
from coldlake.llm.capture_index import CAPTURE_SCHEMA, find_captures, write_index
from coldlake.llm.shared_files import read_ranges, write_file
from coldlake.llm.text import to_utf8
from coldlake.llm.urls import sort_key_of
from coldlake.llm.warc_records import (
    RECORD_SCHEMA,
    Page,
    serialize_record,
    unpacked_record,
)
from coldlake.operators.joins import lookup_join, salted_join
from coldlake.operators.skew import detect_skewed_keys
from coldlake.runtime import (
    materialize,
    create_report_df,
    scratch_scope,
    get_shuffle_partitions,
)

# Records that start in the same file block of this size are read by the same task.
_RANGE_BYTES = 4 * 1024 * 1024
_MAX_UNICODE_CHAR = chr(0x10FFFF)


@dataclass(frozen=True)
class Archive:
    """A folder with ``.warc.gz`` files under ``records`` and their capture index under ``index``.

    The index defines which records belong to the archive. It excludes orphan files left by
    failed tasks.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages_df: DataFrame,
        folder: str,
        captured_at: datetime,
        min_revisit_bytes: int = 0,
        file_bytes: int = 1024**3,
        file_records: int = 100_000,
        block_lines: int = 1000,
    ) -> "Archive":
        """Write one record per row (``page_id``, ``url``, ``html``) to a new folder.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is
        written as a response and the others as revisits of it. Files roll over on reaching
        ``file_bytes`` or ``file_records``; a task holds one file's record locations in memory.

        Null html is written as an empty payload, and payloads are never truncated. Null or
        malformed URLs round-trip unchanged. Rows tied for the lowest id are all responses, so
        duplicate rows produce duplicate records. Revisits never refer to a row with a null id.
        Empty input produces an empty archive, and other columns are ignored.
        """
        spark = pages_df.sparkSession
        if FileSystemClient(spark).exists(folder):
            raise FileExistsError(f"{folder} exists; an archive is written once")
        archive = cls(spark, folder)
        with scratch_scope(spark):
            records_df = _with_originals(pages_df, min_revisit_bytes).select(
                sort_key_of(F.col("url")),
                "page_id",
                "url",
                "payload",
                "first_id",
                "first_url",
            )
            records_folder = archive._part("records")
            write_partition = partial(
                _write_files, records_folder, captured_at, file_bytes, file_records
            )
            captures_df = materialize(
                map_partitions(records_df, write_partition, CAPTURE_SCHEMA)
            )
            write_index(captures_df, archive._part("index"), block_lines)
        return archive

    def read_urls(self, urls_df: DataFrame) -> DataFrame:
        """Read each record matching a ``url`` once, ignoring scheme, fragment and host case.

        All URLs without a host, including null, share one key and so match each other's records.
        """
        key = sort_key_of(F.col("url"))
        return self._read(urls_df.select(key.alias("low"), key.alias("high")))

    def read_domain(self, domain: str) -> DataFrame:
        """Read the records of a host and all its subdomains."""
        reversed_host = ",".join(reversed(domain.lower().split(".")))
        return self._read_prefixes(f"{reversed_host})", f"{reversed_host},")

    def read_all(self) -> DataFrame:
        return self._read_prefixes("")

    def _read_prefixes(self, *prefixes: str) -> DataFrame:
        ranges = [(prefix, prefix + 2 * _MAX_UNICODE_CHAR) for prefix in prefixes]
        return self._read(
            create_report_df(self.spark, ranges, "low string, high string")
        )

    def _read(self, ranges_df: DataFrame) -> DataFrame:
        # Locations are far smaller than their records, so Spark must not coalesce these partitions.
        block_index = F.floor(F.col("offset") / _RANGE_BYTES)
        locations_df = (
            find_captures(ranges_df, self._part("index"))
            .select("filename", "offset", "length")
            .repartition(get_shuffle_partitions(self.spark), "filename", block_index)
            .sortWithinPartitions("filename", "offset")
        )
        return map_partitions(
            locations_df, partial(_read_records, self._part("records")), RECORD_SCHEMA
        )

    def _part(self, subfolder: str) -> str:
        return FileSystemClient(self.spark).qualified(f"{self.folder}/{subfolder}")


def with_revisited_payloads(
    records_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Return the records with each revisit's ``payload`` filled in from the given responses."""
    originals_df = (
        responses_df.filter("record_type = 'response'")
        .selectExpr("page_id AS refers_to", "payload_digest", "payload AS original")
        .dropDuplicates(["refers_to", "payload_digest"])
    )
    revisits_df = records_df.filter("record_type = 'revisit'")
    resolved_df = lookup_join(
        revisits_df, originals_df, ["refers_to", "payload_digest"], "left"
    )
    return records_df.filter("record_type = 'response'").unionByName(
        resolved_df.withColumn("payload", F.col("original")).drop("original")
    )


def _with_originals(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """For duplicate payloads, add ``first_id`` and ``first_url`` of the page with the lowest id."""
    hashed_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        to_utf8("html").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    first_page = F.min(F.when(F.isnotnull("page_id"), F.struct("page_id", "url")))
    duplicates_df = materialize(
        hashed_df.filter(F.octet_length("payload") >= min_bytes)
        .groupBy("content")
        .agg(first_page["page_id"], first_page["url"], F.count("*"))
        .toDF("content", "first_id", "first_url", "copies")
        .filter("copies > 1")
    )
    skewed_keys = detect_skewed_keys(duplicates_df, ["content"], "copies")
    return salted_join(hashed_df, duplicates_df, ["content"], "left", skewed_keys)


def _write_files(
    folder: str,
    captured_at: datetime,
    file_bytes: int,
    file_records: int,
    partition: Iterator[tuple],
) -> Iterator[tuple]:
    captured_at_utc = captured_at.astimezone(UTC)
    date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at_utc:%Y%m%d%H%M%S}"

    def serialize_rows(rows: Iterator[tuple], places: list[tuple]) -> Iterator[bytes]:
        offset = 0
        for key, page_id, url, payload, first_id, first_url in rows:
            original = (
                None if first_id in (None, page_id) else Page(first_id, first_url)
            )
            gzip_member = serialize_record(Page(page_id, url), payload, date, original)
            places.append((key, offset, len(gzip_member)))
            yield gzip_member
            if (offset := offset + len(gzip_member)) >= file_bytes or len(
                places
            ) >= file_records:
                return

    for first_row in partition:
        locations: list[tuple] = []
        filename = write_file(
            folder, ".warc.gz", serialize_rows(chain([first_row], partition), locations)
        )
        yield from (
            (key, timestamp, filename, offset, length)
            for key, offset, length in locations
        )


def _read_records(folder: str, places: Iterator[tuple]) -> Iterator[tuple]:
    return map(unpacked_record, read_ranges(folder, places))
