"""Upserts and insert-only merges implemented as joins.

No broadcast is forced. When the changes are known to be small, Spark broadcasts them and only scans
the target; larger changes use sort-merge joins. In that case the target is either aggregated by key
or salted first, so a heavily duplicated key does not end up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.functions.evaluation import evaluate_once
from coldlake.functions.text import column
from coldlake.operators.copies import repeat_rows
from coldlake.operators.joins import join_on, lookup_join, salted_join
from coldlake.operators.schemas import SchemaConflictError
from coldlake.operators.skew import detect_skewed_keys
from coldlake.runtime import fits_broadcast, materialize


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match the same target row."""


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Return the target with matched rows fully replaced and unmatched source rows inserted.

    No rows are deleted, so duplicate keys in the target remain duplicated. Null keys never match
    unless ``nulls_match`` is set.
    """
    require_same_columns(target_df, source_df)
    source_keys_df = source_df.select(*keys)
    if fits_broadcast(source_keys_df):
        counts_df = _count_matched_keys(target_df, source_keys_df, keys, nulls_match)
        is_skewed = None
    else:
        # Count the target's keys once, for both skew detection and row replication.
        counts_df = materialize(_count_rows_by_key(target_df, keys).filter("_held > 1"))
        is_skewed = detect_skewed_keys(counts_df, keys, "_held")
    unmatched_df = salted_join(
        target_df, source_keys_df, keys, "left_anti", is_skewed, nulls_match
    )
    # Emit each source row once, plus one copy for each additional target row with the same key.
    extra_copies = evaluate_once(F.col("_held") - 1).alias("_further")
    extra_counts_df = counts_df.select(*keys, extra_copies)
    to_replicate_df = join_on(
        source_df, extra_counts_df.filter("_further > 0"), keys, "inner", nulls_match
    )
    replicated_df = repeat_rows(to_replicate_df, F.col("_further")).drop("_further")
    return unmatched_df.unionByName(source_df).unionByName(replicated_df)


def filter_new_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, without deduplicating them.

    Only keys are shuffled to find the overlap. The overlap is usually tiny, in which case the
    source rows are filtered without a shuffle.
    """
    existing_keys_df = _count_matched_keys(
        target_df, source_df.select(*keys).distinct(), keys
    ).select(*keys)
    return lookup_join(source_df, materialize(existing_keys_df), keys, "left_anti")


def find_duplicate_keys(
    target_df: DataFrame, batches_df: DataFrame, key: str, batch_col: str
) -> DataFrame:
    """Return the keys duplicated within each batch, flagging those that would block its merge.

    The target stores its keys as strings. Duplicates of a key that is not in the target do not
    block the merge; they are all inserted.
    """
    duplicates_df = (
        batches_df.groupBy(batch_col, key)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    keyed_df = materialize(
        duplicates_df.withColumn("_text", column(key).cast("string"))
    )
    target_keys_df = target_df.select(column(key).alias("_text"))
    match_counts_df = _count_matched_keys(
        target_keys_df, keyed_df.select("_text").distinct(), ["_text"]
    )
    return lookup_join(keyed_df, match_counts_df, ["_text"], "left").select(
        batch_col,
        key,
        "copies",
        F.zeroifnull("_held").alias("target_rows"),
        F.isnotnull("_held").alias("blocks_merge"),
    )


def require_same_columns(target_df: DataFrame, source_df: DataFrame) -> None:
    """Raise ``SchemaConflictError`` unless both have the same columns and types, in any order."""
    mismatched_cols = sorted(
        {name for name, _ in set(target_df.dtypes) ^ set(source_df.dtypes)}
    )
    if mismatched_cols:
        raise SchemaConflictError(
            f"source and target differ in columns: {', '.join(mismatched_cols)}"
        )


def require_single_matches(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = False,
) -> None:
    """Raise ``AmbiguousMergeError`` if a key in the target is duplicated in the source."""
    duplicates_df = (
        source_df.groupBy(*keys)
        .agg(F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    example = (
        _count_matched_keys(target_df, duplicates_df, keys, nulls_match)
        .select(*keys)
        .first()
    )
    if example is not None:
        raise AmbiguousMergeError(
            f"several source rows match the target row with {example.asDict()}"
        )


def _count_matched_keys(
    target_df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Return the target's row count, as ``_held``, for each key that also appears in ``keys_df``.

    If ``keys_df`` can be broadcast, Catalyst pushes the semi join below the aggregation.
    """
    return join_on(
        _count_rows_by_key(target_df, keys),
        keys_df.select(*keys),
        keys,
        "left_semi",
        nulls_match,
    )


def _count_rows_by_key(target_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return target_df.groupBy(*keys).agg(F.count("*").alias("_held"))
