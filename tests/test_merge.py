import random
import re

import pytest
from pyspark.sql import functions as F

from coldlake.lake.merging import merge_into
from coldlake.operators.compare import changed_values, compare_by_key
from coldlake.operators.merge import AmbiguousMergeError, filter_new_rows, upsert
from coldlake.operators.schemas import SchemaConflictError
from coldlake.runtime import materialize
from tests.support import (
    assert_rows,
    create_df,
    get_physical_plan,
    rows_of,
    rows_per_task,
)

SCHEMA = "id string, value string"


def reference_upsert(target, changes):
    changes_by_id = {row[0]: row for row in changes if row[0] is not None}
    target_keys = {key for key, _ in target if key is not None}
    inserted = [row for row in changes if row[0] not in target_keys]
    return [changes_by_id.get(row[0], row) for row in target] + inserted


def create_skewed_table(session, num_rows=90_000):
    """Return a materialized DataFrame in which a third of the rows have id 0."""
    range_df = session.range(num_rows, numPartitions=8)
    key = F.when(F.col("id") % 3 != 0, F.col("id")).otherwise(0).cast("string")
    return materialize(
        range_df.select(key.alias("id"), F.md5(F.expr("string(id)")).alias("value"))
    )


@pytest.mark.parametrize("seed", range(3))
def test_upsert_matches_reference_implementation(spark, seed):
    rng = random.Random(seed)
    ids = [None, "7.0", " 7", *map(str, range(12))]
    target = [(rng.choice(ids), f"old {i}") for i in range(20)]
    changes = [(key, rng.choice([None, "new"])) for key in rng.sample(ids, 8)]
    merged = upsert(
        create_df(spark, SCHEMA, *target), create_df(spark, SCHEMA, *changes), ["id"]
    )
    assert_rows(merged, *reference_upsert(target, changes))


def test_null_keys_match_only_when_enabled(spark):
    target = create_df(spark, SCHEMA, (None, "old"))
    changes = create_df(spark, SCHEMA, (None, "new"))
    assert_rows(upsert(target, changes, ["id"]), (None, "old"), (None, "new"))
    assert_rows(upsert(target, changes, ["id"], nulls_match=True), (None, "new"))


def test_columns_are_matched_by_name(spark):
    changes = create_df(spark, "value string, id string", ("new", "1"))
    assert_rows(
        upsert(create_df(spark, SCHEMA, ("1", "old")), changes, ["id"]), ("1", "new")
    )


def test_merge_into_is_idempotent(spark, lake):
    table = lake.table("orders")
    table.overwrite(
        create_df(spark, SCHEMA, ("1", "old"), ("1", "older"), ("2", "old"))
    )
    changes = create_df(spark, SCHEMA, ("1", "new"), ("3", "new"))
    for _ in range(2):
        assert merge_into(table, changes, ["id"]) == 2
        assert_rows(
            table.read(), ("1", "new"), ("1", "new"), ("2", "old"), ("3", "new")
        )


def test_unmatched_rows_with_duplicate_keys_are_all_inserted(spark, lake):
    table = lake.table("orders")
    table.overwrite(create_df(spark, SCHEMA, ("1", "old")))
    merge_into(table, create_df(spark, SCHEMA, ("2", "a"), ("2", "b")), ["id"])
    assert_rows(table.read(), ("1", "old"), ("2", "a"), ("2", "b"))


@pytest.mark.parametrize(
    ("columns", "changes", "error", "named"),
    [
        (SCHEMA, [("1", "a"), ("1", "a")], AmbiguousMergeError, "'id': '1'"),
        ("id string", [("1",)], SchemaConflictError, "value"),
        (f"{SCHEMA}, extra string", [("1", "a", "b")], SchemaConflictError, "extra"),
        ("id int, value string", [(1, "a")], SchemaConflictError, "id"),
    ],
)
def test_rejected_merge_writes_nothing(spark, lake, columns, changes, error, named):
    table = lake.table("orders")
    table.overwrite(create_df(spark, SCHEMA, ("1", "old")))
    files = table.read().inputFiles()
    with pytest.raises(error, match=named):
        merge_into(table, create_df(spark, columns, *changes), ["id"])
    assert table.read().inputFiles() == files


def test_empty_merge_writes_nothing(spark, lake):
    table = lake.table("orders")
    table.overwrite(create_df(spark, SCHEMA, ("1", "old")))
    files = table.read().inputFiles()
    assert merge_into(table, create_df(spark, SCHEMA), ["id"]) == 0
    assert table.read().inputFiles() == files


def test_filter_new_rows_deduplicates_against_target_only(spark):
    target = create_df(spark, "id string", ("1",), ("1",), (None,))
    incoming = create_df(spark, SCHEMA, ("1", "a"), ("2", "b"), ("2", "c"), (None, "d"))
    assert_rows(
        filter_new_rows(target, incoming, ["id"]), ("2", "b"), ("2", "c"), (None, "d")
    )


def test_small_upsert_does_not_shuffle_target(spark):
    changes = materialize(create_df(spark, SCHEMA, ("0", "new")))
    merged = upsert(create_skewed_table(spark), changes, ["id"])
    assert len(rows_of(merged)) == 90_000
    assert "SortMergeJoin" not in get_physical_plan(merged)


@pytest.mark.parametrize("changed", ["0", "1"], ids=["replaced", "kept"])
def test_large_upsert_spreads_hot_key_across_tasks(large_cluster, changed):
    changes = materialize(
        create_df(large_cluster, SCHEMA, (changed, "new"), ("3", "new"))
    )
    merged = upsert(create_skewed_table(large_cluster), changes, ["id"])
    task_row_counts = rows_per_task(merged)
    assert task_row_counts.total() == 90_001
    assert max(task_row_counts.values()) < 15_000


def test_changed_values_salts_hot_key(large_cluster):
    changes = materialize(
        create_df(large_cluster, SCHEMA, ("0", "new"), ("1", "new"), ("3", "new"))
    )
    changed = changed_values(changes, create_skewed_table(large_cluster), "id")
    task_row_counts = rows_per_task(changed)
    assert task_row_counts.total() == 30_001
    assert max(task_row_counts.values()) < 15_000
    assert re.search(r"SortMergeJoin.*_salt", get_physical_plan(changed))


def test_comparison_counts_differing_rows_per_key(spark):
    source = create_df(spark, SCHEMA, ("1", "a"), ("2", None), ("3", "c"))
    target = create_df(
        spark, SCHEMA, ("1", "a"), ("1", "a"), ("1", "A"), ("2", ""), (None, "x")
    )
    assert_rows(
        compare_by_key(source, target, "id"),
        ("1", 3, 1, True),
        ("2", 1, 1, True),
        ("3", 0, 0, True),
        (None, 1, 1, False),
    )
    changed = changed_values(source, target, "id")
    assert_rows(changed, ("1", "value", "A", "a"), ("2", "value", "", None))
