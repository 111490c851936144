"""Equi-joins on keys with matching names and types, keeping only the left side's key columns."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.functions.text import column
from coldlake.operators.skew import detect_skewed_keys
from coldlake.runtime import fits_broadcast, get_shuffle_partitions


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, using null-safe equality if ``nulls_match`` is set."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    key_pairs = [(column(key), column(alias)) for key, alias in key_aliases.items()]
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases), reduce(and_, conditions), how
    )
    return joined_df.drop(*key_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to an unskewed lookup table, with ``join_on`` semantics.

    A lookup table under Spark's broadcast threshold needs no shuffle of ``df``. Otherwise, rows
    are counted per key, skewed keys are salted, and their lookup rows are replicated for each salt.
    Adaptive query execution alone would miss a skewed key whose rows are similar, because it
    detects skew by compressed size.
    """
    if any(df.schema[key].dataType != lookup_df.schema[key].dataType for key in keys):
        raise TypeError(f"both sides need the same types in {', '.join(keys)}")
    is_skewed = None if fits_broadcast(lookup_df) else detect_skewed_keys(df, keys)
    return salted_join(df, lookup_df, keys, how, is_skewed, nulls_match)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    is_skewed: Column | None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join like ``lookup_join``, using a precomputed predicate from ``detect_skewed_keys``."""
    if is_skewed is None:
        return join_on(df, lookup_df, keys, how, nulls_match)

    num_salts = get_shuffle_partitions(df.sparkSession)
    # Unlike a random salt, a hash of the row and its partition ID is stable across task retries.
    row_hash = F.xxhash64(F.struct("*"), F.spark_partition_id())
    row_salt = (
        F.when(is_skewed, F.pmod(row_hash, F.lit(num_salts))).otherwise(0).cast("int")
    )
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_skewed, num_salts - 1).otherwise(0))
    )
    salted_df = df.withColumn("_salt", row_salt)
    replicated_df = lookup_df.withColumn("_salt", all_salts)
    return join_on(salted_df, replicated_df, [*keys, "_salt"], how, nulls_match).drop(
        "_salt"
    )
