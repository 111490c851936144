"""Test the data quality checks on small synthetic inputs with hand-computed expected results."""

from datetime import date

import pytest

from coldlake.declared import SHIPMENT_OFFSET_TIMES
from coldlake.operators.merge import find_duplicate_keys
from coldlake.operators.recommendations import parse_requests
from coldlake.operators.schemas import SchemaConflictError
from coldlake.plans.snapshots import local_time_shipments
from coldlake.quality import history, landing, tables, upserts
from coldlake.sources.changes import ChangeWindow
from coldlake.sources.landing import FILE_SCHEMA, LandingTable
from tests.support import (
    ROOT,
    assert_rows,
    create_bronze_df,
    naive_datetime,
    create_df,
    request_path,
    utc,
)

EARLY = utc("2022-09-29 18:00")
LATE = utc("2022-09-30 18:00")
WINDOW = ChangeWindow(date(2022, 9, 30), days_back=1)
MIDNIGHT = "2022-09-29 00:00:00"
JUST_BEFORE = "2022-09-28 23:59:59.999"


def create_files_df(spark, *files):
    return create_df(
        spark, FILE_SCHEMA, *[(f"{ROOT}/{path}", *rest) for path, *rest in files]
    )


def landing_table(spark, folder, *files):
    create_files_df(spark, *files).write.parquet(f"{folder}/landing")
    return LandingTable(spark, f"{folder}/landing")


@pytest.fixture
def source_and_bronze(spark):
    """IDs 1 to 4 are in the change window, 5 to 8 are outside it, and 0 is a test order."""
    source = [(n, True, naive_datetime(MIDNIGHT)) for n in (0, 1, 2, 3)] + [
        (4, None, naive_datetime("2023-01-01"))
    ]
    source += [(n, True, naive_datetime(JUST_BEFORE)) for n in (5, 6, 7)] + [
        (8, True, None)
    ]
    bronze = [
        ("1", "true", MIDNIGHT),
        ("1", "True", MIDNIGHT),
        ("2.0", "true", MIDNIGHT),
    ]
    bronze += [("3", "true", MIDNIGHT), ("4", "", "2023-01-01 00:00:00")]
    bronze += [
        ("5", "true", JUST_BEFORE),
        ("6", "true", JUST_BEFORE),
        ("6", None, JUST_BEFORE),
    ]
    return (
        create_df(
            spark, "id bigint, paid boolean, modified_datetime timestamp_ntz", *source
        ),
        create_df(
            spark,
            "id string, paid string, modified_datetime string",
            *bronze,
            *[(None,) * 3] * 2,
        ),
    )


def test_merge_outcome_counts(source_and_bronze):
    assert_rows(upserts.merge_outcome(*source_and_bronze, WINDOW), (4, 1, 2, 2, 6, 11))


def test_change_feed_lists_overwritten_values(source_and_bronze):
    changes_df = upserts.change_feed(*source_and_bronze, WINDOW)
    assert_rows(changes_df, ("1", "paid", "True", "true"), ("4", "paid", "", None))


def test_reconciliation_reports_mismatches_after_upsert(source_and_bronze):
    assert_rows(
        upserts.reconcile_after_upsert(*source_and_bronze, WINDOW),
        *[(order_id, "missing", 0, 0) for order_id in "078"],
        ("1", "repeated", 2, 0),
        ("2.0", "extra", 1, 0),
        (None, "extra", 2, 0),
        ("6", "stale", 2, 1),
    )


def test_lookback_coverage_per_window_length(source_and_bronze):
    coverage_df = upserts.lookback_coverage(
        *source_and_bronze, WINDOW, lengths=[0, 1, 2, 90]
    )
    assert_rows(coverage_df, (0, 1, 1, 5), (1, 4, 3, 3), (2, 7, 5, 1), (90, 7, 5, 1))


def test_duplicate_key_in_batch_blocks_merge_only_if_in_target(spark):
    source_rows = [(1, 7), (1, 7), (1, 8), (1, 8), (1, 8), (1, 9), (2, 9)]
    target_df = create_df(spark, "id string", *zip(["7.0", "8", "8", "9", None]))
    result_df = find_duplicate_keys(
        target_df, create_df(spark, "pull int, id bigint", *source_rows), "id", "pull"
    )
    assert_rows(result_df, (1, 7, 2, 0, False), (1, 8, 3, 2, True))


def test_profile_columns(spark):
    values = [
        None,
        "",
        " ",
        "a",
        "A",
        "7.0",
        "7.0",
        "-7.0",
        "7.00",
        "7.0\n",
        "😀😀😀😀😀",
    ]
    df = create_df(
        spark, "value string, unused string", *[(value, None) for value in values]
    )
    assert_rows(
        tables.profile_columns(df),
        ("value", 11, 1, 1, 9, 3, 5),
        ("unused", 11, 11, 0, 0, 0, None),
    )


def test_checks_each_foreign_key_against_its_parent_table(spark):
    orders_schema = (
        "id bigint, customer_id bigint, integration_id bigint, reship_of_id bigint"
    )
    tables_by_name = {
        "customers": create_df(spark, "id bigint, is_deleted boolean", (1, True)),
        "integrations": create_df(spark, "id bigint", (2,)),
        "orders": create_df(
            spark, orders_schema, (10, 1, 2, 9), (9, 2, 1, 1), (-1, 2, None, None)
        ),
        "shipments": create_df(
            spark,
            "id bigint, customer_id bigint, order_id bigint",
            (5, 9, 9),
            (6, 1, 5),
        ),
    }
    assert_rows(
        tables.find_orphan_references(tables_by_name.get),
        ("orders.customer_id", 2, 2, -1),
        ("orders.integration_id", 1, 1, 9),
        ("orders.reship_of_id", 1, 1, 9),
        ("shipments.customer_id", 9, 1, 5),
        ("shipments.order_id", 5, 1, 6),
    )


def test_carrier_without_active_link_is_unlinked(spark):
    key_schema = "warehouse_id bigint, carrier_code_id bigint"
    early = date(2022, 9, 1)
    late = date(2022, 9, 2)
    shipments = [
        (1, 1, False, early),
        (1, 2, None, early),
        (1, 2, True, late),
        (1, None, False, late),
    ]
    shipments += [(2, 1, False, early), (2, 1, False, late)]
    links = [(1, 1, True), (1, 1, False), (1, 2, False), (1, 2, None)]
    result_df = tables.unlinked_carriers(
        create_df(
            spark,
            f"{key_schema}, is_deleted boolean, estimated_ship_date date",
            *shipments,
        ),
        create_df(spark, f"{key_schema}, is_active boolean", *links),
    )
    assert_rows(result_df, (1, 2, 1, early, 2), (2, 1, 2, late, 0))


def test_finds_unanswered_orders_per_request_row(spark):
    def make_orders(*ids):
        return [{"order_id": order_id} for order_id in ids]

    bronze_df = create_bronze_df(
        spark,
        {
            "name": "a",
            "orders_requested": make_orders(7, 8, 8, 9, None),
            "orders": make_orders("7", 9.0),
        },
        {"name": "a", "orders": make_orders(8)},
        {"name": "b", "orders_requested": make_orders(6), "orders": '[{"order_id": 6}'},
    )
    path_a, path_b = (f"{ROOT}/{request_path(name)}" for name in "ab")
    assert_rows(
        history.unanswered_orders(bronze_df),
        (path_a, "8", True),
        (path_a, "9", False),
        (path_b, "6", False),
    )


def test_row_is_late_only_if_ingest_lag_exceeds_one_day(spark):
    bronze_df = create_bronze_df(
        spark,
        {"name": "a", "timestamp": "2022-09-29T13:00:00-05:00", "orders": [{}, None]},
        {"name": "a", "timestamp": "2022-09-29 17:59:59.999999", "orders": "{}"},
        {"name": "b", "timestamp": "yesterday", "orders": [1]},
        {"name": "a", "processed_time": EARLY},
    )
    summary_df = history.summarize_ingest_runs(parse_requests(bronze_df))
    assert_rows(summary_df, (EARLY, 1, 1, 0, 1, 0, None), (LATE, 2, 3, 3, 1, 1, EARLY))


def test_counts_undeclared_keys_once_per_object_regardless_of_value(spark, tmp_path):
    landing_zone = landing_table(
        spark,
        tmp_path,
        (
            request_path("a"),
            LATE,
            '{"trace": 1, "trace": 2, "Orders": null, "config": {"x": 1}}',
        ),
        (request_path("b"), EARLY, '{"trace": 1}\n{"cut": 1'),
        ("stray.json", EARLY, '{"stray": 1}'),
    )
    bronze_df = create_bronze_df(
        spark,
        {"orders": [{"co2": None, "box_sku": 1}, None, {"co2": 1}]},
        {"orders": [{"lost": 1}, 1]},
    )
    assert_rows(
        history.undeclared_keys(landing_zone, bronze_df),
        ("request", "trace", 2, EARLY),
        ("request", "Orders", 1, LATE),
        ("recommendation", "co2", 2, LATE),
    )


def test_audit_counts_bytes_lines_and_empty_files_per_utc_day(spark):
    files_df = create_files_df(
        spark,
        (request_path("a"), utc("2022-09-30 00:00"), '{"é":1}\r\n \t\r[]\n'),
        (request_path("b"), LATE, ""),
        (request_path("c"), LATE, " \n"),
        (request_path("d"), utc("2022-09-29 23:59:59"), "{}"),
        (request_path("e").upper(), LATE, "x"),
    )
    assert_rows(
        landing.audit_files(files_df),
        ("recommendation", date(2022, 9, 30), 3, 18, 2, 1, 2),
        ("recommendation", date(2022, 9, 29), 1, 2, 1, 0, 0),
        ("other", date(2022, 9, 30), 1, 1, 1, 1, 0),
    )


def test_malformed_line_numbers_account_for_blank_lines(spark):
    files_df = create_files_df(
        spark, ("a", LATE, " {} \r\n\r{} x\n7"), ("b", LATE, "{\n\n}\n")
    )
    assert_rows(
        landing.bad_lines(files_df),
        *[
            (f"{ROOT}/a", line_number, line, False)
            for line_number, line in [(3, "{} x"), (4, "7")]
        ],
        *[
            (f"{ROOT}/b", line_number, line, True)
            for line_number, line in [(1, "{"), (3, "}")]
        ],
    )


def test_measures_arrival_delay_in_utc_days_from_partition_date(spark):
    times = [
        "2022-09-29 23:59:59",
        "2022-09-30 00:00",
        "2022-09-30 23:59:59",
        "2022-10-02 00:00",
    ]
    files = [(request_path(i), utc(time), "") for i, time in enumerate(times)]
    files += [
        (request_path("a", day="2022/02/30"), LATE, ""),
        ("stray/2022/09/01/a.json", LATE, ""),
    ]
    assert_rows(
        landing.summarize_arrival_delays(create_files_df(spark, *files)),
        *[
            ("recommendation", *bucket)
            for bucket in [(-1, 1), (0, 2), (2, 1), (None, 1)]
        ],
    )


def test_failure_rates_count_well_formed_lines_by_folder(spark, tmp_path):
    contents = {
        "start-session/2022/09/01": "{}\n{}\n{}\nbroken",
        "failed_requests/start-session/2022/09/01": "{}",
        "failed_requests/start-store-sync/2022/09/01": "{}",
        "failed_requests/recommendation/2022/09/01": "{}",
        "get-shipment-info/2022/09/01": "broken",
        "start-session/2022/9/2": "{}",
    }
    files = [
        (f"api_requests/{folder}/a.json", LATE, content)
        for folder, content in contents.items()
    ]
    assert_rows(
        landing.compute_failure_rates(landing_table(spark, tmp_path, *files)),
        ("start-session", date(2022, 9, 1), 3, 1, 0.25),
        ("start-store-sync", date(2022, 9, 1), 0, 1, 1.0),
    )


def test_non_string_offset_time_raises_with_column_name(spark):
    dtypes = dict.fromkeys(SHIPMENT_OFFSET_TIMES, "string") | {
        "shipped_dttm": "timestamp"
    }
    with pytest.raises(SchemaConflictError, match="must be text: shipped_dttm$"):
        local_time_shipments(create_df(spark, ", ".join(map(" ".join, dtypes.items()))))
