"""Single-pass, bounded-memory estimates using Spark's mergeable sketches.

Sketches are merged in two stages, starting with groups of adjacent input partitions, so that no
task has to merge one sketch from each of a large table's hundreds of thousands of partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.functions.text import column

_PARTITIONS_PER_MERGE = 512

# These sizes give about 0.1% rank error for quantiles and 0.8% standard error for distinct counts.
_QUANTILE_SKETCH_SIZE = 2048
_DISTINCT_SKETCH_LG_K = 14


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return a bigint column's exact non-null ``count`` and approximate ``quantiles`` array per key.

    Each quantile is an actual input value, with full 64-bit precision.
    """
    partial_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, _partition_group_id())
        .agg(
            F.count("*").alias("count"),
            F.kll_sketch_agg_bigint(value_col, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    return partial_df.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        F.kll_sketch_get_quantile_bigint(
            merged_sketch, F.lit(list(probabilities))
        ).alias("quantiles"),
    )


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return ``approx_distinct`` and exact ``filled_rows`` and ``null_rows`` per string column."""
    # Hash the values first because the HLL sketch ignores empty strings.
    hashes = [
        F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        for name in df.columns
    ]
    partial_df = (
        df.select(F.posexplode(F.array(*hashes)).alias("place", "hash"))
        .groupBy("place", _partition_group_id())
        .agg(
            F.count("hash").alias("filled"),
            F.count_if(F.col("hash").isNull()).alias("nulls"),
            F.hll_sketch_agg("hash", _DISTINCT_SKETCH_LG_K).alias("sketch"),
        )
    )
    column_indices_df = df.sparkSession.range(len(df.columns), numPartitions=1).toDF(
        "place"
    )
    return (
        partial_df.unionByName(column_indices_df, allowMissingColumns=True)
        .groupBy(
            F.get(F.lit(df.columns), F.col("place").cast("int")).alias("field_name")
        )
        .agg(
            F.coalesce(F.sum("filled"), F.lit(0)).alias("filled_rows"),
            F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
                "approx_distinct"
            ),
        )
    )


def find_frequent_values(
    df: DataFrame, value_col: str, min_support: float
) -> DataFrame:
    """Return values making up at least ``min_support`` of the non-null rows, with ``approx_rows``.

    There are no false negatives, and no value below half of ``min_support`` is returned. The
    frequency error is at most a tenth of ``min_support``, because the sketch tracks 40 times as
    many values as can reach the threshold.
    """
    max_frequent_items = math.ceil(1 / min_support)
    max_items_tracked = F.lit(40 * max_frequent_items)
    partial_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(_partition_group_id())
        .agg(
            F.count("*").alias("count"),
            F.call_function(
                "approx_top_k_accumulate", F.col(value_col), max_items_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so empty input yields no rows. A global aggregate fails on zero sketches.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.sum("count").alias("total"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * max_frequent_items)
    )
    return (
        merged_df.select("total", F.inline(top_items))
        .filter(F.col("count") >= 0.75 * min_support * F.col("total"))
        .select(F.col("item").alias(value_col), F.col("count").alias("approx_rows"))
    )


def _partition_group_id() -> Column:
    return F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE).alias(
        "_neighbourhood"
    )
