"""Test order-dependent operators against brute-force results, with a hot key, null keys and ties."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from coldlake.analytics.orders import find_reship_roots, status_history
from coldlake.operators import skew
from coldlake.operators.copies import deduplicate_stream
from coldlake.operators.ordered import as_of_join, compute_summary_stats
from coldlake.operators.timeline import (
    Timeline,
    max_before,
    min_after,
    sum_after,
    sum_before,
)
from tests.support import (
    assert_rows,
    naive_datetime,
    create_df,
    get_physical_plan,
    rows_of,
    utc,
)

KEYS = ["hot", "hot", "hot", "a", "b", None]
EXTRACT_SCHEMA = "id bigint, extract_time timestamp_ntz, status string, modified_datetime timestamp_ntz"


def make_timestamp(minutes):
    return (
        None
        if minutes is None
        else utc("1969-12-31 22:00") + timedelta(minutes=minutes)
    )


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return {key: sorted(group) for key, group in groups.items()}


@pytest.fixture(params=["whole", "sliced"])
def either_way(request, monkeypatch):
    """Run a test with plain windows, then with the skew threshold lowered to slice small inputs."""
    if request.param == "sliced":
        monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 0)


@pytest.mark.usefixtures("either_way")
def test_previous_and_next_rows_are_found_across_slices(spark):
    rng = random.Random(1)
    rows = {(rng.choice(KEYS), rng.randrange(-300, 300)) for _ in range(400)}
    rows |= {("rare", -200), ("rare", 200)}
    df = create_df(spark, "key string, place int", *rows)
    result = Timeline.of(df, ["key"], "place").with_columns(
        df, previous=max_before(F.col("place")), next=min_after(F.col("place"))
    )
    expected = []
    for key, group in group_by_key(rows).items():
        positions = [position for (position,) in group]
        neighbours = zip(
            positions, [None, *positions[:-1]], [*positions[1:], None], strict=True
        )
        expected += [(key, *values) for values in neighbours]
    assert_rows(result, *expected)


@pytest.mark.usefixtures("either_way")
def test_empty_partition_keys_form_single_group(spark):
    df = spark.range(100)
    ranked = Timeline.of(df, [], "id").with_columns(df, place=sum_before(F.lit(1)))
    assert_rows(ranked, *[(i, i) for i in range(100)])


def test_hot_key_is_spread_across_tasks(large_cluster):
    df = large_cluster.range(90_000).withColumn(
        "key", F.expr("if(id % 3 = 0, -1, id div 10)")
    )
    timeline = Timeline.of(df, ["key"], "id")
    ranked = timeline.with_columns(df, place=sum_before(F.lit(1)))
    rows = rows_of(ranked.withColumn("task", F.spark_partition_id()))
    hot_rows = [(row_id, rank, task) for row_id, key, rank, task in rows if key == -1]
    assert_rows(df.filter(timeline.crowded).select("key").distinct(), (-1,))
    assert sorted(row[:2] for row in hot_rows) == [
        (3 * rank, rank) for rank in range(30_000)
    ]
    assert max(Counter(task for *_, task in hot_rows).values()) < 3_000


def test_timeline_shuffles_once_without_hot_keys(spark):
    df = spark.range(50_000).withColumn("key", F.expr("id div 10"))
    ranked = Timeline.of(df, ["key"], "id").with_columns(
        df, earlier=sum_before(F.lit(1)), later=sum_after(F.lit(1))
    )
    assert get_physical_plan(ranked).count("Exchange") == 1


@pytest.mark.usefixtures("either_way")
def test_as_of_join_matches_latest_event_at_or_before_each_probe(spark):
    rng = random.Random(2)
    offsets = [None, *range(0, 300, 3)]
    events = [
        (rng.choice(KEYS), make_timestamp(rng.choice(offsets)), seq)
        for seq in range(90)
    ]
    probes = [
        (rng.choice([*KEYS, "c"]), make_timestamp(rng.choice(offsets)))
        for _ in range(300)
    ]

    def find_latest_event(key, time):
        if key is None or time is None:
            return None
        earlier = [
            (ts, seq)
            for event_key, ts, seq in events
            if event_key == key and ts and ts <= time
        ]
        return max(earlier)[1] if earlier else None

    joined = as_of_join(
        create_df(spark, "key string, time timestamp", *probes),
        create_df(spark, "key string, time timestamp, number int", *events),
        "key",
        "time",
    )
    expected = [(*probe, find_latest_event(*probe)) for probe in probes]
    assert_rows(joined.select("key", "time", "latest.number"), *expected)


@pytest.mark.usefixtures("either_way")
def test_running_totals_handle_ids_beyond_double_precision(spark):
    rng = random.Random(3)
    ids = [*range(-50, 50), *range(2**62, 2**62 + 100)]
    rows = [(rng.choice(KEYS), row_id, rng.randrange(4)) for row_id in ids]
    df = create_df(spark, "key string, id bigint, weight int", *rows)
    expected = [
        (
            key,
            row_id,
            sum(w for i, w in group if i < row_id),
            sum(w for i, w in group if i > row_id),
        )
        for key, group in group_by_key(rows).items()
        for row_id, _ in group
    ]
    totals = Timeline.of(df, ["key"], "id").with_columns(
        df, below=sum_before(F.col("weight")), above=sum_after(F.col("weight"))
    )
    assert_rows(totals.drop("weight"), *expected)


@pytest.mark.usefixtures("either_way")
def test_medians_are_exact(spark):
    rng = random.Random(4)
    rows = [(rng.choice(KEYS), rng.randrange(-40, 40) / 4) for _ in range(500)]
    rows += [("one", 1.0), ("two", 1.0), ("two", 2.0), *[("same", 0.5)] * 4]
    result = compute_summary_stats(
        create_df(spark, "key string, value double", *rows), ["key"], "value"
    )
    agg_funcs = (len, statistics.fmean, statistics.median, max)
    assert {key: stats for key, *stats in rows_of(result)} == {
        key: pytest.approx(
            [agg_func([value for (value,) in group]) for agg_func in agg_funcs]
        )
        for key, group in group_by_key(rows).items()
    }


def test_deduplication_treats_nulls_as_equal(spark):
    rows = [
        ("a", make_timestamp(1)),
        ("a", make_timestamp(2)),
        (None, make_timestamp(1)),
        ("", None),
    ]
    assert_rows(
        deduplicate_stream(create_df(spark, "key string, time timestamp", *rows * 50)),
        *rows,
    )


def test_reship_chains_resolve_to_root_broken_link_or_cycle(spark):
    rng = random.Random(5)
    parents = {node: node - 1 for node in range(1, 70)} | {
        0: None,
        100: 100,
        101: 102,
        102: 101,
    }
    parents |= {node: rng.choice([None, *range(215)]) for node in range(103, 200)}

    def find_root(start):
        visited, current = set(), start
        while parents.get(current) is not None:
            if current in visited:
                return "cycle", None, None
            visited.add(current)
            current = parents[current]
        return "root" if current in parents else "broken", current, len(visited)

    result = find_reship_roots(
        create_df(spark, "id bigint, reship_of_id bigint", *parents.items())
    )
    assert_rows(
        result,
        *[
            (node, *find_root(node))
            for node, parent in parents.items()
            if parent is not None
        ],
    )


def test_recurring_status_starts_new_period(spark):
    days = [naive_datetime(f"2022-09-0{day}") for day in range(1, 7)]
    statuses = [None, None, "shipped", "Shipped", "shipped", "shipped"]
    extracts = [
        (1, day, status, day) for day, status in zip(days, statuses, strict=True)
    ]
    assert_rows(
        status_history(
            create_df(spark, EXTRACT_SCHEMA, *reversed(extracts), *extracts[:3])
        ),
        (1, 1, None, days[0], days[2], 2),
        (1, 2, "shipped", days[2], days[3], 1),
        (1, 3, "Shipped", days[3], days[4], 1),
        (1, 4, "shipped", days[4], None, 2),
    )


@pytest.mark.usefixtures("either_way")
def test_status_periods_span_slices_and_dst_transition(spark):
    rng = random.Random(6)
    times = [
        naive_datetime("2022-03-13 00:00") + timedelta(minutes=minute)
        for minute in range(300)
    ]
    statuses = [rng.choice(["new", "shipped", None]) for _ in times]
    statuses[100:220] = ["held"] * 120
    extracts = [
        (1, time, status, time) for time, status in zip(times, statuses, strict=True)
    ]

    periods = [list(run) for _, run in groupby(extracts, key=lambda row: row[2])]
    starts = [*(run[0][1] for run in periods), None]
    assert_rows(
        status_history(create_df(spark, EXTRACT_SCHEMA, *extracts, *extracts[::7])),
        *[
            (1, n + 1, run[0][2], *starts[n : n + 2], len(run))
            for n, run in enumerate(periods)
        ],
    )
