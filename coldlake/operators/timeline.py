"""Running aggregates over ordered groups that may be too large for a single task.

A standard window sends all rows for a key to one task. That works for nearly all keys, so rows are
first counted per key to detect skew. The few skewed keys are split into range buckets on the order
column. Each bucket is processed independently, and only one summary row per bucket is combined.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from coldlake.functions.times import ntz_to_utc_timestamp
from coldlake.operators.skew import detect_skewed_keys
from coldlake.runtime import materialize, get_shuffle_partitions

_SLICES_PER_PARTITION = 4


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding or following rows with the same key.

    ``merge`` combines partial results from separate row ranges. Any partial result may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[list[Column]], Column]
    after: bool = False

    def over(self, keys: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(
            F.desc(order_col) if self.after else order_col
        )
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over preceding rows, or 0 for a key's first row."""
    return RunningAggregate(
        value, F.sum, lambda partials: sum(map(F.zeroifnull, partials))
    )


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum over following rows, or 0 for a key's last row."""
    return replace(sum_before(value), after=True)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over preceding rows.

    For a struct whose first field is the order column, this is the previous non-null value.
    """
    return RunningAggregate(
        value, F.max, lambda partials: F.array_max(F.array(*partials))
    )


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over following rows.

    For a struct whose first field is the order column, this is the next non-null value.
    """
    return RunningAggregate(
        value, F.min, lambda partials: F.array_min(F.array(*partials)), after=True
    )


@dataclass(frozen=True)
class Timeline:
    """A window specification with bucket boundaries for skewed keys.

    Attributes:
        keys: The columns to group by. Nulls group together; if empty, all rows form one group.
        order: A numeric or timestamp column to order by. Must be non-null and unique within a key.
        crowded: A predicate matching the skewed keys to bucket, or None if there are none.
        cuts: The order column values at which each new bucket starts.
    """

    keys: Sequence[str]
    order: str
    crowded: Column | None = None
    cuts: Sequence[float] = ()

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_col: str) -> "Timeline":
        """Fit a timeline to ``df``. The result is also valid for any subset of its rows.

        ``df`` is scanned multiple times, so materialize it first if it is expensive to compute.
        """
        timeline = cls(keys, order_col, detect_skewed_keys(df, keys))
        if timeline.crowded is None:
            return timeline
        num_buckets = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        probabilities = [i / num_buckets for i in range(1, num_buckets)]
        splits = timeline._with_position(df).approxQuantile(
            "_position", probabilities, 0.25 / num_buckets
        )
        return replace(timeline, cuts=sorted(set(splits)))

    def with_columns(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each running aggregate."""
        if self.crowded is None:
            return df.withColumns(
                {
                    name: agg.merge([agg.over(self.keys, self.order)])
                    for name, agg in aggregates.items()
                }
            )
        bucket_keys = ["_key", "_slice"]
        bucketed_df = self._sliced(df)
        other_buckets_df = materialize(
            _aggregate_other_slices(bucketed_df.filter(self.crowded), aggregates)
        )
        merged_cols = [
            agg.merge(
                [agg.over(bucket_keys, self.order), F.col("_beyond")[name]]
            ).alias(name)
            for name, agg in aggregates.items()
        ]
        return bucketed_df.join(other_buckets_df, bucket_keys, "left").select(
            *df.columns, *merged_cols
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_key`` and the bucket ID ``_slice``. All rows of an unskewed key share one bucket."""
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="_position",
            outputCol="_slice",
        )
        # A struct makes the join key null-safe, but Parquet cannot store an empty struct.
        key = F.struct(*self.keys) if self.keys else F.lit(0)
        bucketed_df = bucketizer.transform(self._with_position(df))
        return bucketed_df.withColumns(
            {"_key": key, "_slice": F.col("_slice").cast("int")}
        )

    def _with_position(self, df: DataFrame) -> DataFrame:
        """Add ``_position``: the order column cast to double for skewed keys, otherwise null."""
        order_expr = F.col(self.order)
        if isinstance(df.schema[self.order].dataType, TimestampNTZType):
            order_expr = ntz_to_utc_timestamp(order_expr)
        return df.withColumn(
            "_position", F.when(self.crowded, order_expr.cast("double"))
        )


def _aggregate_other_slices(
    bucketed_df: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute each aggregate over the preceding or following buckets, per key and bucket."""
    summaries_df = bucketed_df.groupBy("_key", "_slice").agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    running_cols = [
        replace(agg, value=F.col(name)).over(["_key"], "_slice").alias(name)
        for name, agg in aggregates.items()
    ]
    return summaries_df.select(
        "_key", "_slice", F.struct(*running_cols).alias("_beyond")
    )
