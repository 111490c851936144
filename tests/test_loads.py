from dataclasses import dataclass, field
from datetime import date

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from coldlake.declared import RETIRED_TABLES
from coldlake.plans.loads import load_tables, build_load_plan, resolve_target_names
from coldlake.plans.registrations import drop_retired
from coldlake.sources import paging
from coldlake.sources.changes import ChangeWindow
from coldlake.sources.export import Export
from tests.support import (
    assert_rows,
    naive_datetime,
    create_df,
    get_physical_plan,
    rows_of,
)

RUN_DATE = date(2022, 9, 30)
ORDER_SCHEMA = "id bigint, modified_datetime timestamp_ntz"
MIDNIGHT = naive_datetime("2022-09-29 00:00")
JUST_BEFORE = naive_datetime("2022-09-28 23:59:59.999")


@dataclass
class FakeSource:
    """DataFrame-backed source that records which tables are read."""

    spark: SparkSession
    frames: dict
    schema: str = "beta"
    asked: list = field(default_factory=list)

    def tables(self):
        return create_df(self.spark, "name string", *[(name,) for name in self.frames])

    def read(self, name, window=None):
        self.asked.append(name)
        return window.rows_of(self.frames[name]) if window else self.frames[name]


def ids(spark, *values):
    return create_df(spark, "id int", *[(value,) for value in values])


def test_each_table_uses_its_load_mode(spark, lake):
    orders = [
        (1, JUST_BEFORE),
        (2, MIDNIGHT),
        (3, None),
        (4, naive_datetime("2030-01-01")),
        (0, MIDNIGHT),
    ]
    tables = {
        "orders": create_df(spark, ORDER_SCHEMA, *orders),
        "boxes": ids(spark, 1, 2).withColumn("unset", F.lit(None)),
        "drafts": ids(spark),
        "tokens": ids(spark, 1),
    }
    source = FakeSource(spark, tables)
    existing_rows = [("1", "old"), ("2", "old"), ("9", "old")]
    lake.table("orders").overwrite(
        create_df(spark, "id string, modified_datetime string", *existing_rows)
    )

    for _ in range(2):
        assert_rows(
            load_tables(lake, source, RUN_DATE),
            ("beta.orders", "upsert", 2, 4, "loaded"),
            ("beta.boxes", "snapshot", 2, 2, "loaded"),
            ("beta.drafts", "snapshot", 0, 0, "empty"),
            ("beta.tokens", "skip", 0, 0, "skipped"),
        )
    assert "tokens" not in source.asked
    assert lake.catalog.names() == ["boxes", "orders"]
    assert lake.catalog.read("boxes").dtypes == [("id", "string"), ("unset", "string")]
    assert_rows(
        lake.catalog.read("orders"),
        ("1", "old"),
        ("2", "2022-09-29 00:00:00"),
        ("4", "2030-01-01 00:00:00"),
        ("9", "old"),
    )


def test_empty_source_preserves_existing_snapshot(spark, lake, caplog):
    load_tables(lake, FakeSource(spark, {"boxes": ids(spark, 1)}), RUN_DATE)
    report_df = load_tables(lake, FakeSource(spark, {"boxes": ids(spark)}), RUN_DATE)
    assert_rows(report_df, ("beta.boxes", "snapshot", 0, 1, "empty"))
    assert "the snapshot for boxes is empty" in caplog.text


def test_initial_upsert_includes_rows_outside_lookback_window(spark, lake):
    orders_df = create_df(
        spark, ORDER_SCHEMA, (1, JUST_BEFORE), (2, None), (-1, MIDNIGHT)
    )
    load_tables(lake, FakeSource(spark, {"orders": orders_df}), RUN_DATE)
    assert_rows(lake.catalog.read("orders").select("id"), ("1",), ("2",))


def test_repair_upserts_rows_outside_lookback_window_and_is_idempotent(spark, lake):
    orders_df = create_df(
        spark, ORDER_SCHEMA, (1, JUST_BEFORE), (2, None), (3, None), (0, None)
    )
    source = FakeSource(spark, {"orders": orders_df})
    table = lake.table("orders")
    existing_rows = [("1", "stale"), ("3", None), ("9", "removed at the source")]
    table.overwrite(
        create_df(spark, "id string, modified_datetime string", *existing_rows)
    )
    for loaded_count, status in [(2, "loaded"), (0, "empty")]:
        report_df = load_tables(lake, source, RUN_DATE, repair=True)
        assert_rows(report_df, ("beta.orders", "upsert", loaded_count, 4, status))
        assert len(table.versions()) == 2
    assert_rows(
        table.read(), ("1", "2022-09-28 23:59:59.999"), ("2", None), *existing_rows[1:]
    )


def test_loads_only_requested_tables(spark, lake):
    source = FakeSource(
        spark, {name: ids(spark, 1) for name in ("boxes", "bags", "tokens")}
    )
    load_tables(lake, source, RUN_DATE, tables=["bags", "tokens"])
    assert source.asked == lake.catalog.names() == ["bags"]


def test_table_names_are_case_and_whitespace_sensitive(spark, lake):
    names = ["Tokens", "tokens ", "boxes", "Boxes", "Ziptable_Import"]
    source = FakeSource(
        spark, {name: ids(spark, index) for index, name in enumerate(names)}
    )
    plan_df = build_load_plan(source).select("output_folder", "mode")
    assert_rows(plan_df, *[(name, "snapshot") for name in names])
    load_tables(lake, source, RUN_DATE)
    assert drop_retired(lake) == []
    targets = resolve_target_names(names)
    assert (targets["boxes"], targets["Ziptable_Import"]) == (
        "boxes",
        "Ziptable_Import",
    )
    for index, name in enumerate(names):
        assert_rows(lake.catalog.read(targets[name]), (str(index),))


def test_dropping_retired_tables_keeps_their_files(spark, lake):
    for name in (RETIRED_TABLES[0], f"{RETIRED_TABLES[0]}_archive"):
        lake.table(name).overwrite(ids(spark, 1))
    location = lake.catalog.location(RETIRED_TABLES[0])
    assert drop_retired(lake) == [RETIRED_TABLES[0]]
    assert drop_retired(lake) == []
    assert lake.catalog.names() == [f"{RETIRED_TABLES[0]}_archive"]
    assert_rows(spark.read.parquet(location, recursiveFileLookup=True), (1,))


def test_change_window_filters_are_pushed_down(spark, small_export):
    changes_df = Export(spark, small_export).read(
        "orders", ChangeWindow(RUN_DATE, days_back=1)
    )
    metadata = (
        changes_df._jdf.queryExecution().sparkPlan().collectLeaves().head().metadata()
    )
    assert "GreaterThan(id,0)" in metadata.apply("PushedFilters")
    assert "GreaterThanOrEqual(modified_datetime,2022-09-29T00:00)" in metadata.apply(
        "PushedFilters"
    )


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_keyset_pagination_covers_window_in_numeric_order(spark, id_type):
    keys = [-4, 0, 2, 9, 10, 11, 100, 2**31, 2**53 + 1, 2**53 + 2]
    rows = [(key, MIDNIGHT) for key in keys] + [(5, JUST_BEFORE), (6, None)]
    df = create_df(spark, "number bigint, changed timestamp_ntz", *rows)
    df = df.withColumn("number", F.col("number").cast(id_type))

    def make_window(after_id):
        return ChangeWindow(
            RUN_DATE, 1, after_id, id_column="number", modified_column="changed"
        )

    pages, after_id = [], 0
    while page := sorted(
        int(key) for key, _ in rows_of(paging.get_page(df, make_window(after_id), 3))
    ):
        pages.append(("t", 3, len(pages) + 1, after_id, page[0], page[-1], len(page)))
        after_id = page[-1]
    assert [page[-3:-1] for page in pages] == [
        (2, 10),
        (11, 2**31),
        (2**53 + 1, 2**53 + 2),
    ]
    assert_rows(paging.compute_page_bounds({"t": df}, make_window(0), [3]), *pages)


def test_get_page_avoids_full_sort(spark, small_export):
    lanes_df = Export(spark, small_export).table("src_carrier_ziptable")
    assert "TakeOrderedAndProject" in get_physical_plan(
        paging.get_page(lanes_df, ChangeWindow(RUN_DATE))
    )


def test_high_water_mark_compares_string_ids_numerically(spark):
    df = create_df(spark, "id string", ("9",), ("10",), ("70.0",), (" 80",), (None,))
    assert_rows(paging.get_high_water_mark(df), (5, 10, 3))
