import pytest
from pyspark.sql import functions as F

from coldlake.operators import skew
from coldlake.operators.joins import join_on, lookup_join
from coldlake.runtime import materialize, clone_session
from tests.support import assert_same_rows, create_df, get_physical_plan, rows_per_task


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_salted_join_matches_unsalted_join(
    large_cluster, monkeypatch, how, nulls_match
):
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 0)
    key = "CASE id % 4 WHEN 0 THEN 'hot' WHEN 1 THEN 'unmatched' WHEN 2 THEN string(id) END AS key"
    df = large_cluster.range(400, numPartitions=8).selectExpr("id", key)
    lookup_df = create_df(
        large_cluster, "key string, n int", ("hot", 1), (None, 2), ("2", 3), ("3", 4)
    )
    salted_df = lookup_join(df, lookup_df, ["key"], how, nulls_match)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, join_on(df, lookup_df, ["key"], how, nulls_match))


@pytest.mark.parametrize(
    ("partitions", "value"),
    [(32, "0"), (1, "id")],
    ids=["copies", "all in one partition"],
)
def test_splits_hot_key_below_aqe_skew_threshold(spark, partitions, value):
    session = clone_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    numbers_df = session.range(90_000, numPartitions=partitions)
    skewed_df = numbers_df.selectExpr(
        f"{value} AS value", "if(id % 3 = 0, 0, id) AS id"
    )
    lookup_df = session.range(1000).withColumn("found", F.lit(True))
    assert (
        max(rows_per_task(join_on(skewed_df, lookup_df, ["id"], "left")).values())
        > 30_000
    )
    assert (
        max(rows_per_task(lookup_join(skewed_df, lookup_df, ["id"], "left")).values())
        < 7_500
    )


def test_broadcasts_small_lookup_without_counting_rows(spark):
    unreadable_df = spark.range(10**12).selectExpr("bigint(raise_error('read')) AS id")
    joined_df = lookup_join(
        unreadable_df, materialize(spark.range(10)), ["id"], "left_anti"
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types in id"):
        lookup_join(
            create_df(spark, "id int"), create_df(spark, "id bigint"), ["id"], "left"
        )
