"""Detect skewed keys that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.functions.text import column
from coldlake.runtime import get_shuffle_partitions

# Keys with at most this many rows are never worth splitting.
SMALL_GROUP_ROWS = 10_000


def detect_skewed_keys(
    df: DataFrame, keys: Sequence[str], count_col: str | None = None
) -> Column | None:
    """Return a predicate matching the skewed keys, or None if there are none.

    A skewed key has more rows than the average shuffle partition, so there are fewer skewed keys
    than partitions and the predicate stays small. It matches on hashes; a collision only causes a
    small key to be split too, which is harmless. The input is scanned once. If it is already
    aggregated, ``count_col`` names the column holding the row counts.
    """
    # Without keys, all rows form one group, which Spark warns about regardless of size.
    min_rows = SMALL_GROUP_ROWS if keys else 0
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(F.struct(*map(column, keys)))
    if count_col:
        counts_df = df.select(key_hash.alias("hash"), column(count_col).alias("count"))
    else:
        counts_df = df.groupBy(key_hash.alias("hash")).count()
    # Two rows have a null hash: the grand total, which sorts first, and the subtotal of small keys.
    largest_groups = (
        counts_df.withColumn("hash", F.when(F.col("count") > min_rows, F.col("hash")))
        .rollup("hash")
        .agg(F.sum("count").alias("size"))
        .orderBy(F.desc("size"))
        .take(num_partitions + 2)
    )
    threshold = largest_groups[0].size / num_partitions if largest_groups else 0
    skewed_hashes = [
        hash_
        for hash_, size in largest_groups
        if hash_ is not None and size > threshold
    ]
    return key_hash.isin(skewed_hashes) if skewed_hashes else None
