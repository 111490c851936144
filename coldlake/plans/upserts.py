"""Incremental loads: upsert recent source table changes into bronze by id."""

from coldlake.lake import Table
from coldlake.lake.merging import merge_into
from coldlake.operators.text import cast_to_strings
from coldlake.quality.upserts import reconcile
from coldlake.runtime import materialize
from coldlake.sources.changes import ChangeWindow, Source


def load_changes(target: Table, source: Source, name: str, window: ChangeWindow) -> int:
    """Upsert the source rows in the change window into bronze and return the number loaded.

    The window is read in one parallel scan, without pagination. If the target does not exist, all
    rows above the starting id are loaded, since later windows would never include the older rows.
    """
    source_df = source.read(name, window if target.exists() else None)
    if source_df is None:
        return 0
    return merge_into(
        target,
        cast_to_strings(source_df.filter(window.is_after_id())),
        [window.id_column],
    )


def load_differences(
    target: Table, source: Source, name: str, window: ChangeWindow
) -> int:
    """Upsert source rows that are missing or stale in bronze, regardless of modification time.

    This repairs rows that no lookback window covers, such as those with a null modification time.
    It scans the full source table, but merges only the rows that differ and returns their count.
    """
    source_df = source.read(name)
    if source_df is None:
        return 0
    key = window.id_column
    eligible_df = cast_to_strings(source_df.filter(window.is_after_id()))
    if not target.exists():
        return merge_into(target, eligible_df, [key])
    staged_df = materialize(eligible_df)
    diff_df = reconcile(staged_df, target.read(), key).filter(
        "finding IN ('missing', 'stale')"
    )
    return merge_into(
        target,
        staged_df.join(materialize(diff_df.select(key)), key, "left_semi"),
        [key],
    )
