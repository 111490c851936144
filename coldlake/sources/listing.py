"""Distributed listing and reading of the files under a folder.

Spark's built-in readers hold every file name on the driver, and skip empty files and names that
start with ``_`` or ``.``. These functions do neither. They access storage through Arrow, so a
folder is a URI such as ``hdfs://``, ``abfss://``, ``s3://`` or a mounted ``file://``.
"""

import sys
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "name string, path string, modified_time timestamp"

_ENTRY_SCHEMA = "name string, encoded string, is_folder boolean, micros long"
# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_FOLDERS_PER_CORE = 4
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 * 1024 * 1024


def list_files(
    spark: SparkSession,
    root: str,
    folder_filter: Callable[[str], object] = lambda folder: True,
) -> DataFrame:
    """List each file's root-relative ``name``, URL-encoded ``path`` and modification time.

    Only folders whose names pass ``folder_filter`` are traversed. Pending folders are repartitioned
    between passes to avoid skew when one customer has most of the files.
    """
    num_partitions = spark.sparkContext.defaultParallelism
    entries_df = spark.sql(
        "SELECT '' AS name, '' AS encoded, true AS is_folder, 0L AS micros"
    )
    for _ in range(2):
        walk = partial(_walk, root, folder_filter, num_partitions * _FOLDERS_PER_CORE)
        entries_df = entries_df.mapInArrow(walk, _ENTRY_SCHEMA).repartition(
            num_partitions, "name"
        )
    return entries_df.mapInArrow(
        partial(_walk, root, folder_filter, sys.maxsize), _ENTRY_SCHEMA
    ).select(
        "name",
        F.col("encoded").alias("path"),
        F.timestamp_micros("micros").alias("modified_time"),
    )


def with_content(listing_df: DataFrame, root: str) -> DataFrame:
    """Replace ``name`` with the file's full ``content``, decoding invalid UTF-8 as U+FFFD.

    Files deleted since they were listed are dropped.
    """
    output_schema = f"{listing_df.schema.toDDL()}, content string"
    content_df = listing_df.mapInArrow(partial(_read, root), output_schema)
    return content_df.filter("content IS NOT NULL").drop("name")


def resolve_file_system(folder_uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a folder URI, which must include its scheme."""
    scheme, _, rest = folder_uri.partition(":")
    return FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _walk(
    root: str,
    folder_filter: Callable,
    max_pending: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and list folders breadth-first until ``max_pending`` are queued."""
    pending_folders: deque[str] = deque()
    for batch in batches:
        schema = batch.schema
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        pending_folders.extend(batch["name"].filter(is_folder).to_pylist())
        yield batch.filter(~is_folder)

    def iter_entries() -> Iterator[tuple]:
        fs, root_path = resolve_file_system(root)
        while 0 < len(pending_folders) < max_pending:
            folder = pending_folders.popleft()
            # Only the root must exist; a subfolder may have been deleted since it was discovered.
            for file_info in fs.get_file_info(
                FileSelector(f"{root_path}/{folder}", bool(folder))
            ):
                name = folder + file_info.base_name
                if file_info.type == FileType.File:
                    yield name, quote(name), False, file_info.mtime_ns // 1000
                elif file_info.type == FileType.Directory and folder_filter(f"{name}/"):
                    pending_folders.append(f"{name}/")
        yield from ((folder, "", True, 0) for folder in pending_folders)

    for rows in batched(iter_entries(), _ENTRIES_PER_BATCH):
        columns = [pa.array(values) for values in zip(*rows)]
        yield pa.record_batch(columns, schema=schema)


def _read(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, root_path = resolve_file_system(root)

    def read_content(name: str) -> str | None:
        try:
            with fs.open_input_stream(f"{root_path}/{name}", compression=None) as file:
                return file.read().decode(errors="replace")
        except FileNotFoundError:
            return None

    for batch in batches:
        contents, buffered_size = [], 0
        for end, name in enumerate(batch["name"].to_pylist(), start=1):
            contents.append(read_content(name))
            buffered_size += len(contents[-1] or "")
            if buffered_size >= _BYTES_PER_BATCH or end == len(batch):
                batch_slice = batch.slice(end - len(contents), len(contents))
                yield batch_slice.append_column(
                    "content", pa.array(contents, pa.string())
                )
                contents, buffered_size = [], 0
