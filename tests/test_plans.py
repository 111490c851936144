"""Check that jobs on the largest tables avoid unnecessary shuffles, sorts and hashing."""

import re
from datetime import date

import pytest

from coldlake.quality import history, upserts
from coldlake.runtime import materialize, clone_session
from coldlake.sources.changes import ChangeWindow
from coldlake.sources.export import Export
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def small_window(spark):
    """Return source and bronze tables, both too large to broadcast, and a ten-row change window."""
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": 50_000})
    modified_expr = (
        "if(id <= 10, DATE '2022-09-30', DATE '2020-01-01') AS modified_datetime"
    )
    source = materialize(
        session.range(100_000).selectExpr(
            "id", "md5(string(id)) AS notes", modified_expr
        )
    )
    bronze = source.selectExpr(
        "string(id)", "upper(notes) AS notes", "string(modified_datetime)"
    )
    return source, materialize(bronze), ChangeWindow(date(2022, 9, 30))


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df)


def test_request_deduplication_does_not_sort_or_shuffle_by_payload(
    large_cluster, small_export
):
    plan = get_final_plan(
        history.deduplicate_requests(
            Export(large_cluster, small_export).table("bronze_requests")
        )
    )
    keys = re.findall(r"(?:hashpartitioning\(|Sort \[).*", plan)
    assert keys and not [key for key in keys if "orders" in key]


def test_change_feed_does_not_shuffle_bronze(small_window):
    plan = get_final_plan(upserts.change_feed(*small_window))
    assert "SortMergeJoin" not in plan
    assert "hashpartitioning" not in plan.partition("BroadcastHashJoin")[2]


def test_merge_outcome_hashes_bronze_only_after_join(small_window):
    post_join_plan, join_node, pre_join_plan = get_final_plan(
        upserts.merge_outcome(*small_window)
    ).partition("BroadcastHashJoin")
    assert join_node and "sha2" in post_join_plan
    assert "sha2" not in pre_join_plan and "hashpartitioning" not in pre_join_plan
