"""Streaming file sources that read each path once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from coldlake.files import FileSystemClient
from coldlake.runtime import underutilizes_cores

# Split a large backlog into micro-batches, so that a restart reprocesses at most one of them.
FILES_PER_BATCH = 100_000


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that accepts late-arriving files of any age.

    By default, Spark skips files more than a week older than the newest one it has seen.
    """
    return spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    nested: bool = False,
) -> DataFrame:
    """Stream a Parquet folder, glob or single file, repartitioning small inputs to use all cores.

    With ``nested``, subfolders are read recursively and partition discovery is disabled.
    """
    batch_reader = spark.read.schema(schema) if schema else spark.read
    static_df = batch_reader.parquet(path, recursiveFileLookup=nested)
    if FileSystemClient(spark).is_file(path):
        # The streaming file source only accepts folders and globs, so wrap the name in a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    stream_reader = create_file_stream_reader(spark, files_per_batch).schema(
        static_df.schema
    )
    stream_df = stream_reader.parquet(path, recursiveFileLookup=nested)
    if underutilizes_cores(static_df):
        return stream_df.repartition(spark.sparkContext.defaultParallelism)
    return stream_df
