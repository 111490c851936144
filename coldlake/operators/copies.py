"""Skew-resistant row deduplication and replication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 10_000


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives.

    Streaming ``dropDuplicates`` shuffles every row, which sends all duplicates of a row to the same
    task. To limit that skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    # Nested so that it is pickled by value and executors do not need to import this package.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def repeat_rows(df: DataFrame, repeat_count: Column) -> DataFrame:
    """Repeat each row ``repeat_count`` times. The count must be at least 1.

    The work is split into chunks and repartitioned first, so a row with a large count is expanded
    across many tasks.
    """
    chunk_start = F.explode(
        F.sequence(F.lit(1), repeat_count, F.lit(_COPIES_PER_CHUNK))
    )
    chunk_end = F.least(repeat_count, F.col("_first") + _COPIES_PER_CHUNK - 1)
    return (
        df.withColumn("_first", chunk_start)
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_copy", F.explode(F.sequence("_first", chunk_end)))
        .drop("_first", "_copy")
    )
