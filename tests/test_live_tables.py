"""Test that live tables reach the same state with in-order input, reversed input or a crash."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from coldlake.declared import HISTORY_BRONZE
from coldlake.lake.compaction import compact
from coldlake.plans.live import update_live_tables
from coldlake.sources.streams import read_parquet_stream
from coldlake.streaming import live_tables
from tests.support import (
    SimulatedCrash,
    TableZone,
    assert_rows,
    create_bronze_df,
    naive_datetime,
    create_df,
    crash_after,
    utc,
)


@pytest.fixture(params=["in order", "backwards with a stop"])
def deliver(request, monkeypatch):
    """Return a function that writes batches one at a time and runs a job after each."""

    def run(batches, write_batch, job):
        if request.param == "in order":
            for batch in batches:
                write_batch(batch)
                job()
            return
        for index, batch in enumerate(reversed(batches)):
            write_batch(batch)
            if index == 1:
                crash_after(monkeypatch, "patch")
                with pytest.raises(SimulatedCrash):
                    job()
            job()

    return run


@pytest.fixture
def follow_frames(spark, tmp_path, deliver):
    """Return a function that feeds DataFrames to a streaming job one at a time."""
    input_dir = str(tmp_path / "inbox")

    def run(job, table, batches):
        deliver(
            batches,
            lambda df: df.write.mode("append").parquet(input_dir),
            lambda: job(table, read_parquet_stream(spark, input_dir)),
        )

    return run


def test_merge_keeps_latest_extract_per_order(spark, lake, follow_frames):
    table = lake.table("orders")
    existing_rows = [("1", "old"), ("1", "older"), ("3.0", "old"), (None, "old")]
    table.overwrite(create_df(spark, "id string, status string", *existing_rows))
    schema = "id bigint, status string, extract_time timestamp_ntz"
    early = naive_datetime("2022-09-28 04:00")
    late = naive_datetime("2022-09-28 16:00")
    extracts = [
        create_df(
            spark, schema, (1, "shipped", early), (2, "new", early), (2, "new", early)
        ),
        create_df(spark, schema, (1, None, late), (3, "new", late), (0, "test", late)),
    ]
    follow_frames(live_tables.merge_extracts, table, extracts)
    assert_rows(
        table.read(),
        ("1", None),
        ("1", None),
        ("2", "new"),
        ("3", "new"),
        *existing_rows[2:],
    )


def test_duplicate_and_late_requests_are_counted_once(spark, lake, follow_frames):
    first = {"name": "a", "timestamp": "2022-07-01 10:05:00"}
    same_instant = {"name": "a", "timestamp": "2022-07-01T12:05:00+02:00"}
    latest = {"name": "c", "timestamp": "2022-09-30 17:59:59"}
    batches = [
        create_bronze_df(
            spark, first, first, {"name": "b", "timestamp": "2022-07-01 10:59:59"}
        ),
        create_bronze_df(
            spark, same_instant, latest, {"name": "d", "timestamp": "unknown"}
        ),
    ]
    table = lake.table("hourly", "silver")
    follow_frames(live_tables.count_hourly_requests, table, batches)
    assert_rows(
        table.read(),
        (
            "17",
            utc("2022-07-01 10:00"),
            2,
            utc("2022-07-01 10:05"),
            utc("2022-07-01 10:59:59"),
        ),
        (
            "17",
            utc("2022-09-30 17:00"),
            1,
            utc(latest["timestamp"]),
            utc(latest["timestamp"]),
        ),
    )


def test_older_request_does_not_overwrite_newer_recommendation(
    spark, lake, follow_frames
):
    def make_request(name, time, order_id, service, rank=1):
        option = {
            "order_id": order_id,
            "option_rank": rank,
            "carrier_service_code": service,
        }
        return {"name": name, "timestamp": f"2022-09-30 {time}:00", "orders": [option]}

    batches = [
        create_bronze_df(
            spark,
            make_request("z", "10:00", 1, "old"),
            make_request("b", "10:00", 2, None),
        ),
        create_bronze_df(
            spark,
            make_request("a", "11:00", 1, "new"),
            make_request("c", "12:00", 1, "second best", rank=2),
            make_request("a", "10:00", 2, "loses the tie"),
        ),
    ]
    table = lake.table("best", "silver")
    follow_frames(live_tables.track_best_recommendations, table, batches)
    result_df = table.read().select("order_id", "request_id", "carrier_service_code")
    assert_rows(result_df, ("1", "a.json", "new"), ("2", "b.json", None))


def test_each_failure_is_counted_in_four_sliding_windows(
    spark, lake, tmp_path, deliver
):
    def make_failure_file(name, time, status):
        record = json.dumps({"requestTime": f"2022-09-30T{time}", "statusCode": status})
        return {f"api_requests/failed_requests/sync/2022/09/30/{name}.json": record}

    zone = TableZone(spark, tmp_path / "landing")
    table = lake.table("failures", "silver")
    batches = [
        make_failure_file("a", "10:00:00", "503") | make_failure_file("b", "?", 500),
        make_failure_file("c", "10:44:59", 404),
    ]
    deliver(batches, zone.land, lambda: live_tables.count_failures(table, zone.landing))
    counts = {"09:15": (1, 1), "09:30": (1, 1), "09:45": (2, 1), "10:00": (2, 1)}
    counts |= {"10:15": (1, 0), "10:30": (1, 0)}
    assert_rows(
        table.read(),
        *[("sync", utc(f"2022-09-30 {start}"), *n) for start, n in counts.items()],
    )


def test_live_tables_start_and_resume_after_bronze_compaction(spark, lake, tmp_path):
    bronze = lake.table(HISTORY_BRONZE)
    zone = TableZone(spark, tmp_path / "landing")

    def ingest_and_compact(*order_ids):
        for order_id in order_ids:
            options = [{"order_id": order_id, "option_rank": 1}]
            request = {
                "name": order_id,
                "timestamp": "2022-09-30 10:00:00",
                "orders": options,
            }
            bronze.append(create_bronze_df(spark, request))
        assert compact(bronze).files_after == 1

    ingest_and_compact(1, 2)
    Path(urlparse(bronze.folder).path, bronze.versions()[0]).rename(
        tmp_path / "archived"
    )
    for new_order_ids, expected_count in [((), 2), ((3,), 3)]:
        ingest_and_compact(*new_order_ids)
        assert_rows(
            update_live_tables(lake, zone.landing),
            ("hourly_requests", 1),
            ("best_recommendations", expected_count),
            ("failure_counts", 0),
        )
        assert_rows(
            lake.catalog.read("hourly_requests").select("requests"), (expected_count,)
        )


def create_ten_batch_stream(spark, input_dir):
    """Create a stream of single-request micro-batches, two for each of five (day, order) pairs."""
    for i in range(10):
        options = [{"order_id": i // 2, "option_rank": 1, "box_sku": i}]
        timestamp = f"2022-09-1{i // 2} 10:0{i}:00"
        request_df = create_bronze_df(
            spark, {"name": i, "timestamp": timestamp, "orders": options}
        )
        request_df.write.mode("append").parquet(str(input_dir))
    return read_parquet_stream(spark, str(input_dir), files_per_batch=1)


def test_hourly_count_batch_rewrites_only_affected_days(spark, lake, tmp_path):
    table = lake.table("hourly", "silver")
    live_tables.count_hourly_requests(
        table, create_ten_batch_stream(spark, tmp_path / "inbox")
    )
    expected = [(utc(f"2022-09-1{day} 10:00"), 2) for day in range(5)]
    assert_rows(table.read().select("hour_start", "requests"), *expected)
    all_written_files = Path(urlparse(table.folder).path).rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in all_written_files) == 10
    assert compact(table).files_after == 1
    assert_rows(table.read().select("hour_start", "requests"), *expected)


def test_keyed_table_exposes_each_batch_and_is_rewritten_once(
    spark, lake, tmp_path, monkeypatch
):
    table = lake.table("best", "silver")
    stream_df = create_ten_batch_stream(spark, tmp_path / "inbox")
    crash_after(monkeypatch, "patch", calls=4)
    with pytest.raises(SimulatedCrash):
        live_tables.track_best_recommendations(table, stream_df)
    assert_rows(
        table.read().select("order_id", "box_sku"), ("0", "1"), ("1", "3"), ("2", "4")
    )
    crash_after(monkeypatch, "overwrite")
    with pytest.raises(SimulatedCrash):
        live_tables.track_best_recommendations(table, stream_df)
    live_tables.track_best_recommendations(table, stream_df)
    assert_rows(table.read().select("box_sku"), *zip("13579"))
    assert table.versions() == ["v000001", "v000002"]


def test_live_tables_stream_from_bronze_in_external_folder(spark, lake, tmp_path):
    first, second = (
        {"name": name, "timestamp": "2022-09-30 10:00:00"} for name in "ab"
    )
    create_bronze_df(spark, first).write.parquet(str(tmp_path / "earlier"))
    lake.catalog.register(HISTORY_BRONZE, str(tmp_path / "earlier"))
    zone = TableZone(spark, tmp_path / "landing")
    update_live_tables(lake, zone.landing)
    lake.table(HISTORY_BRONZE).append(create_bronze_df(spark, second))
    update_live_tables(lake, zone.landing)
    assert_rows(lake.catalog.read("hourly_requests").select("requests"), (2,))


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, lake, tmp_path
):
    zone = TableZone(spark, tmp_path / "landing")
    table = lake.table("failures", "silver")
    zone.land({"notes.txt": "no failure"})
    original_conf = spark.conf.getAll
    live_tables.count_failures(table, zone.landing)
    assert (
        "RocksDBStateStore"
        in Path(urlparse(table.checkpoint).path, "offsets", "0").read_text()
    )
    assert spark.conf.getAll == original_conf
