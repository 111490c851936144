"""Upserts into a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.lake.tables import Table
from coldlake.lake.versions import DAYS, KEYS, PatchRule, epoch_day
from coldlake.operators.merge import (
    require_same_columns,
    require_single_matches,
    upsert,
)
from coldlake.runtime import materialize, scratch_scope


def merge_into(
    target: Table, changes_df: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> int:
    """Upsert changes into a stored table and return the number of source rows.

    Nothing is written if there are no changes, if the source and target columns differ
    (``SchemaConflictError``) or if multiple source rows match the same target row
    (``AmbiguousMergeError``).
    """
    if not target.exists():
        return target.overwrite(changes_df, unless_empty=True).count()
    target_df = target.read()
    require_same_columns(target_df, changes_df)
    with scratch_scope(target.spark):
        # The merge reads the changes several times, and a live source could change between reads.
        changes_df = materialize(changes_df)
        row_count, distinct_key_count = changes_df.agg(
            F.count("*"), F.count_distinct(F.struct(*keys))
        ).first()
        if distinct_key_count < row_count:
            require_single_matches(target_df, changes_df, keys, nulls_match)
        if row_count:
            target.overwrite(upsert(target_df, changes_df, keys, nulls_match))
    return row_count


def upsert_by_key(target: Table, changes_df: DataFrame, keys: Sequence[str]) -> int:
    """Upsert changes as a merge-on-read patch and return the number of source rows.

    Only the changes are written. They are visible immediately, but reads require a join until
    ``compact_key_patches`` runs. Source keys must be unique, and key matching is null-safe.
    """
    if not target.exists():
        return target.overwrite(changes_df, unless_empty=True).count()
    require_same_columns(target.read(), changes_df)
    changes_df = materialize(changes_df)
    if row_count := changes_df.count():
        target.patch(changes_df, PatchRule(KEYS, "-".join(keys)))
    return row_count


def compact_key_patches(target: Table) -> None:
    """Merge any pending ``upsert_by_key`` patches into the table in a single rewrite."""
    version = target.newest()
    if version and version.row_rule and version.row_rule.kind == KEYS:
        with scratch_scope(target.spark):
            base_df = target.read_files().drop("_metadata")
            keys = version.row_rule.by.split("-")
            changes_df = materialize(target.read_patched())
            target.overwrite(upsert(base_df, changes_df, keys, nulls_match=True))


def upsert_by_day(
    target: Table, changes_df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> int:
    """Upsert changes by rewriting only the affected UTC days, and return the number of source rows.

    ``timestamp_col`` names the timestamp column among ``keys``. Source keys must be unique, and key
    matching is null-safe.
    """
    target.create(changes_df.schema)
    changes_df = materialize(changes_df)
    day = F.expr(epoch_day(timestamp_col))
    counts_by_day = dict(changes_df.groupBy(day).count().collect())
    if counts_by_day:
        target_df = target.read().filter(day.isin(list(counts_by_day)))
        target.patch(
            upsert(target_df, changes_df, keys, nulls_match=True),
            PatchRule(DAYS, timestamp_col),
        )
    return sum(counts_by_day.values())
