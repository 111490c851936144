"""Checks on how well lookback upserts keep a bronze table in sync with its typed source table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.functions.text import column, fingerprint
from coldlake.operators.compare import changed_values, compare_by_key
from coldlake.operators.joins import lookup_join
from coldlake.operators.text import cast_to_strings
from coldlake.operators.timeline import Timeline, max_before
from coldlake.runtime import fits_broadcast, materialize
from coldlake.sources.changes import ChangeWindow

LOOKBACK_LENGTHS = (0, 1, 2, 4, 7, 30, 90)


def merge_outcome(
    source: DataFrame, bronze: DataFrame, window: ChangeWindow
) -> DataFrame:
    """Count the rows an upsert would insert, update, rewrite unchanged and leave untouched.

    Only bronze rows with an id in the change window are compared. The rest are just counted.
    """
    key = window.id_column
    changes = _materialize_changes(source, window)
    matched_df = lookup_join(bronze, changes.select(key), [key], "left_semi")
    target_rows = F.col("target_rows")
    differing_rows = F.col("differing_rows")
    inserted = F.count_if(target_rows == 0)
    rows_before = bronze.count()
    return compare_by_key(changes, matched_df, key).agg(
        F.count("*").alias("source_rows"),
        inserted.alias("inserted"),
        _sum_or_zero(differing_rows).alias("changed"),
        _sum_or_zero(target_rows - differing_rows).alias("rewritten_same"),
        (rows_before - _sum_or_zero(target_rows)).alias("untouched"),
        (rows_before + inserted).alias("rows_after"),
    )


def change_feed(
    source: DataFrame, bronze: DataFrame, window: ChangeWindow
) -> DataFrame:
    """Return each bronze value that upserting the window would overwrite, with its new value."""
    key = window.id_column
    changes = _materialize_changes(source, window)
    if not fits_broadcast(changes):
        # The ids alone may still be small enough to broadcast, filtering bronze without a shuffle.
        ids = materialize(changes.select(key))
        bronze = bronze.join(ids, key, "left_semi") if fits_broadcast(ids) else bronze
    return changed_values(changes, bronze, key)


def reconcile(source: DataFrame, bronze: DataFrame, key: str = "id") -> DataFrame:
    """Compare bronze with the full source table and return the mismatched ids.

    The finding is ``missing`` (only in the source), ``extra`` (only in bronze), ``stale`` (at least
    one bronze row differs) or ``repeated`` (identical duplicates), whichever applies first.
    """
    return _classify_mismatches(
        compare_by_key(cast_to_strings(source), bronze, key), key
    )


def reconcile_after_upsert(
    source: DataFrame, bronze: DataFrame, window: ChangeWindow
) -> DataFrame:
    """Return the mismatches ``reconcile`` would still report after upserting the window.

    The merge does not need to run: each upserted id would match the source and keep its existing
    row count, or have one row if it is new.
    """
    key = window.id_column
    is_upserted = F.col("taken") == "true"
    annotated_df = cast_to_strings(source.withColumn("taken", window.holds_row()))
    post_merge_counts = {
        "target_rows": F.greatest("target_rows", F.when(is_upserted, 1)),
        "differing_rows": F.when(is_upserted, 0).otherwise(F.col("differing_rows")),
    }
    return _classify_mismatches(
        compare_by_key(annotated_df, bronze, key, ["taken"]).withColumns(
            post_merge_counts
        ),
        key,
    )


def lookback_coverage(
    source: DataFrame,
    bronze: DataFrame,
    window: ChangeWindow,
    lengths: Sequence[int] = LOOKBACK_LENGTHS,
) -> DataFrame:
    """Count the rows read, and the out-of-sync rows repaired and missed, per lookback length.

    The tables are compared only once, regardless of the number of lengths.
    """
    eligible_df = source.filter(window.is_after_id())
    min_lookback_days = F.coalesce(
        *[
            F.when(replace(window, days_back=days).is_recent(), days)
            for days in sorted(lengths)
        ]
    )
    annotated_df = cast_to_strings(
        eligible_df.withColumn("days_needed", min_lookback_days)
    )
    is_out_of_sync = (F.col("target_rows") == 0) | (F.col("differing_rows") > 0)

    def build_coverage_metrics(days: int) -> Column:
        in_lookback = F.coalesce(F.col("days_needed").cast("int") <= days, F.lit(False))
        return F.struct(
            F.lit(days).alias("days_back"),
            F.count_if(in_lookback).alias("rows_read"),
            F.count_if(is_out_of_sync & in_lookback).alias("repaired"),
            F.count_if(is_out_of_sync & ~in_lookback).alias("missed"),
        )

    return (
        compare_by_key(annotated_df, bronze, window.id_column, carried=["days_needed"])
        .filter("in_source")
        .agg(F.array(*map(build_coverage_metrics, lengths)).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def measure_extract_overlap(extracts: DataFrame) -> DataFrame:
    """Count the new, changed, unchanged and duplicate rows per ``extract_time``.

    A row is new if no earlier extract contains its id. Otherwise it is compared with that id's
    previously extracted version. Additional rows for an id within one extract are duplicates.
    """
    key_columns = ["id", "extract_time"]
    value_columns = [
        column(name).cast("string")
        for name in extracts.columns
        if name not in key_columns
    ]
    versions = materialize(
        extracts.select(*key_columns, fingerprint(*value_columns).alias("digest"))
        .groupBy(*key_columns)
        .agg(F.max("digest").alias("digest"), F.count("*").alias("copies"))
    )
    is_unchanged = F.col("digest") == F.col("previous.digest")
    return (
        Timeline.of(versions, ["id"], "extract_time")
        .with_columns(versions, previous=max_before(F.struct("extract_time", "digest")))
        .groupBy("extract_time")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count_if(F.isnull("previous")).alias("first_rows"),
            F.count_if(~is_unchanged).alias("changed_rows"),
            F.count_if(is_unchanged).alias("unchanged_rows"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
        )
    )


def _materialize_changes(source: DataFrame, window: ChangeWindow) -> DataFrame:
    """Materialize the rows in the change window, cast to strings.

    Without materializing, Spark would estimate them to be as large as the whole source table.
    """
    return materialize(cast_to_strings(window.rows_of(source)))


def _classify_mismatches(comparison_df: DataFrame, key: str) -> DataFrame:
    target_rows = F.col("target_rows")
    differing_rows = F.col("differing_rows")
    finding = (
        F.when(target_rows == 0, "missing")
        .when(~F.col("in_source"), "extra")
        .when(differing_rows > 0, "stale")
        .when(target_rows > 1, "repeated")
    )
    return comparison_df.select(
        key,
        finding.alias("finding"),
        target_rows.alias("bronze_rows"),
        F.when(F.col("in_source"), differing_rows).otherwise(0).alias("stale_rows"),
    ).filter("finding IS NOT NULL")


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
