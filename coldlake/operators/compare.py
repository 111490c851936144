"""Compare a source with its target copy. All columns must be strings and source keys unique."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.functions.text import column, fingerprint
from coldlake.operators.joins import lookup_join
from coldlake.operators.merge import require_same_columns


def compare_by_key(
    source_df: DataFrame, target_df: DataFrame, key: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Return ``in_source``, ``target_rows`` and ``differing_rows`` for each key on either side.

    Null keys form one group. ``carried`` lists extra source columns that are passed through without
    being compared. Rows are hashed and aggregated rather than joined, so shuffled rows are small
    and heavily duplicated keys are partially aggregated before the shuffle.
    """
    require_same_columns(target_df, source_df.drop(*carried))
    digest = fingerprint(*map(column, target_df.columns)).alias("digest")
    combined_df = source_df.select(
        key, digest, F.lit(True).alias("in_source"), *carried
    ).unionByName(
        target_df.select(key, digest, F.lit(False).alias("in_source")),
        allowMissingColumns=True,
    )
    source_aggs = [F.max(name).alias(name) for name in ("in_source", *carried)]
    versions_df = combined_df.groupBy(key, "digest").agg(
        F.count_if(~F.col("in_source")).alias("copies"), *source_aggs
    )
    return versions_df.groupBy(key).agg(
        F.sum("copies").alias("target_rows"),
        F.sum(F.when(F.col("in_source"), 0).otherwise(F.col("copies"))).alias(
            "differing_rows"
        ),
        *source_aggs,
    )


def changed_values(source_df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, column and distinct target value that the source would overwrite."""
    require_same_columns(target_df, source_df)
    value_cols = [name for name in target_df.columns if name != key]
    updates_df = source_df.select(key, F.struct(*map(column, value_cols)).alias("_new"))
    comparisons = F.arrays_zip(
        F.lit(value_cols).alias("column_name"),
        F.array(*map(column, value_cols)).alias("old_value"),
        F.array("_new.*").alias("new_value"),
    )
    return (
        lookup_join(target_df, updates_df, [key], "inner")
        .select(key, F.inline(comparisons))
        .filter("old_value IS DISTINCT FROM new_value")
        .distinct()
    )
