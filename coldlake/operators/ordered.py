"""Skew-tolerant operators for latest rows, as-of joins and exact medians."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.operators.joins import lookup_join
from coldlake.operators.timeline import Timeline, max_before, sum_after, sum_before
from coldlake.runtime import materialize


def get_max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of ``order_cols`` per key, with nulls sorting lowest."""
    max_struct = F.max(F.struct(*order_cols)).alias("_best")
    return df.groupBy(*keys).agg(max_struct).select(*keys, "_best.*")


def as_of_join(
    left_df: DataFrame, events_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add ``latest`` to each left row: the last event for its key at or before its time, or null.

    Both sides must have the ``key`` column and a ``time_col`` timestamp; nulls in either never
    match. ``latest`` is a struct of the event's time and other columns, and ties resolve to the
    greatest struct. Both sides are unioned and sorted together to avoid a many-to-many range join.
    """
    payload_cols = [name for name in events_df.columns if name not in (key, time_col)]
    combined_df = materialize(
        events_df.select(
            key, time_col, F.struct(time_col, *payload_cols).alias("event")
        )
        .unionByName(
            left_df.select(key, time_col, F.lit(True).alias("asked")),
            allowMissingColumns=True,
        )
        .filter(F.isnotnull(key) & F.isnotnull(time_col))
        .groupBy(key, time_col)
        .agg(F.max("event").alias("event"), F.max("asked").alias("asked"))
    )
    latest_events_df = (
        Timeline.of(combined_df, [key], time_col)
        .with_columns(combined_df, earlier=max_before(F.col("event")))
        .filter("asked")
        .select(key, time_col, F.coalesce("event", "earlier").alias("latest"))
    )
    return lookup_join(left_df, latest_events_df, [key, time_col], "left")


def compute_summary_stats(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``count``, ``mean``, exact ``median`` and ``max`` of ``value_col`` per key.

    The column must be numeric and non-null. A distinct value contributes to the median if at most
    half of the rows are below it and at most half are above it.
    """
    counts_df = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    )
    frequency = F.col("copies")
    is_median = F.abs(F.col("below") - F.col("above")) <= frequency
    return (
        Timeline.of(counts_df, keys, value_col)
        .with_columns(
            counts_df, below=sum_before(frequency), above=sum_after(frequency)
        )
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("count"),
            (F.sum(frequency * F.col(value_col)) / F.sum(frequency)).alias("mean"),
            F.avg(F.when(is_median, F.col(value_col))).alias("median"),
            F.max(value_col).alias("max"),
        )
    )
