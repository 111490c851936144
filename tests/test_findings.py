"""Test duplicate and outage detection on inputs with known results."""

from datetime import timedelta

from coldlake.analytics.failures import find_failure_bursts
from coldlake.operators.recommendations import to_silver
from coldlake.quality.history import deduplicate_requests, find_duplicate_requests
from coldlake.quality.upserts import measure_extract_overlap
from tests.support import assert_rows, create_bronze_df, naive_datetime, create_df, utc


def test_deduplication_keeps_earliest_loaded_request(spark):
    early = utc("2022-09-28 18:00")
    late = utc("2022-09-29 18:00")
    orders_a = [{"order_id": 1}]
    orders_b = [{"order_id": 2}]
    bronze_df = create_bronze_df(
        spark,
        {"name": "retried", "customer": 1, "orders": orders_a, "processed_time": late},
        {"name": "retried", "customer": 2, "orders": orders_a, "processed_time": early},
        {"name": "retried", "customer": 2, "orders": orders_b, "processed_time": early},
        {
            "name": "same body",
            "customer": 3,
            "orders": orders_a,
            "processed_time": late,
        },
        {"name": "unreadable"},
    )
    deduped_df = deduplicate_requests(bronze_df)
    assert_rows(
        deduped_df.select("processed_time", "copies"), (early, 2), (early, 1), (late, 1)
    )
    assert_rows(to_silver(deduped_df).select("customer_id"), ("2",), ("2",), ("3",))
    assert_rows(find_duplicate_requests(deduped_df))


def test_overlap_compares_with_previous_extract_containing_id(spark):
    first, second, third = (naive_datetime(f"2022-09-2{day}") for day in (7, 8, 9))
    extracts_df = create_df(
        spark,
        "id bigint, notes string, extract_time timestamp_ntz",
        *[(1, None, first), (2, "a", first), (2, "a", first)],
        *[(2, "b", second), (3, None, second)],
        *[(1, None, third), (2, "a", third), (3, "", third)],
    )
    assert_rows(
        measure_extract_overlap(extracts_df),
        (first, 3, 2, 0, 0, 1),
        (second, 2, 1, 1, 0, 0),
        (third, 3, 0, 2, 1, 0),
    )


def test_failure_burst_gap_threshold_is_inclusive(spark):
    start = utc("2022-09-30 10:07")
    gap = timedelta(minutes=10)
    next_burst_start = start + 3 * gap + timedelta(microseconds=1)
    failures_df = create_df(
        spark,
        "endpoint string, failed_at timestamp, server_error boolean",
        *[
            ("sync", start, True),
            ("sync", start + gap, None),
            ("sync", start + 2 * gap, False),
        ],
        *[("sync", next_burst_start, True)] * 2,
        ("session", start, True),
    )
    assert_rows(
        find_failure_bursts(failures_df, least_failures=2),
        ("sync", start, start + 2 * gap, 3, 1),
        ("sync", next_burst_start, next_burst_start, 2, 2),
    )
