import json
import os
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from coldlake.declared import (
    HISTORY_BRONZE,
    HISTORY_SILVER,
    REQUEST_COLUMNS,
    REQUEST_GLOB,
)
from coldlake.functions.paths import file_name, build_folder_pattern
from coldlake.functions.times import trailing_days
from coldlake.lake.compaction import compact
from coldlake.operators.recommendations import flatten, to_silver
from coldlake.plans.history import (
    HistorySettings,
    catch_up_silver,
    rebuild_silver,
    refresh_history,
)
from coldlake.plans.reloads import build_reload_report, reload_rewritten
from coldlake.quality.landing import audit_files, recover_multiline_requests
from coldlake.sources.export import EXPORT_TIME
from coldlake.sources.landing import LandingTable
from coldlake.streaming.packing import pack_landing
from coldlake.streaming.queries import request_bronze_ingest
from coldlake.streaming.requests import ingest_requests
from tests.support import (
    ROOT,
    FolderZone,
    SimulatedCrash,
    TableZone,
    assert_rows,
    assert_same_rows,
    create_bronze_df,
    read_exported_rows,
    create_df,
    read_landing_lines,
    parse_raw_members,
    request_path,
    rows_of,
    crash_after,
    utc,
)

FIRST_RUN = utc("2022-09-29 18:00")
SECOND_RUN = utc("2022-09-30 18:00")


def make_request_json(request_id):
    return json.dumps({"profile_id": request_id, "orders": [{"order_id": request_id}]})


def make_request_files(*request_ids):
    return {
        request_path(request_id): make_request_json(request_id)
        for request_id in request_ids
    }


def read_loaded_requests(bronze):
    return bronze.read().select(
        file_name(F.col("input_file_name")), "profile_id", "processed_time"
    )


def test_ingest_matches_parsed_lines_of_new_files(spark, data_dir):
    ingested_paths = {
        row["input_file_name"]
        for row in read_exported_rows(data_dir, "bronze_requests")
    }
    expected = [
        (*map(parse_raw_members(line).get, REQUEST_COLUMNS), path, EXPORT_TIME)
        for path, line in read_landing_lines(data_dir, f"/{REQUEST_GLOB}")
        if path not in ingested_paths
    ]
    assert expected
    assert_rows(request_bronze_ingest(spark, data_dir), *expected)


def test_ingests_one_row_per_non_blank_line(lake, zone):
    # The truncated and pretty-printed files are synthetic test data.
    zone.land(
        {
            request_path(
                "lines"
            ): f"{make_request_json(1)}\r\n \t\n{make_request_json(1)}\r{make_request_json(2)}\n",
            request_path("cut"): make_request_json(3)[:-5],
            request_path("pretty"): '{\n"profile_id": 4\n}',
            request_path("blank"): " \n",
            request_path("deep", day="2022/09/30/10"): make_request_json(5),
            request_path("other").replace("RECOMMENDATION", "LABEL"): make_request_json(
                6
            ),
        }
    )
    bronze = lake.table(HISTORY_BRONZE)
    ingest_requests(bronze, zone.landing, FIRST_RUN)
    assert_rows(
        read_loaded_requests(bronze).drop("processed_time"),
        *[("lines.json", profile_id) for profile_id in "112"],
        ("cut.json", None),
        *[("pretty.json", None)] * 3,
    )


def test_ingests_each_path_once_even_if_rewritten(lake, zone):
    bronze = lake.table(HISTORY_BRONZE)
    zone.land(make_request_files(1))
    ingest_requests(bronze, zone.landing, FIRST_RUN)
    assert ingest_requests(bronze, zone.landing, SECOND_RUN) == []
    zone.land({request_path(1): make_request_json(9), **make_request_files(2)})
    ingest_requests(bronze, zone.landing, SECOND_RUN)
    assert_rows(
        read_loaded_requests(bronze),
        ("1.json", "1", FIRST_RUN),
        ("2.json", "2", SECOND_RUN),
    )


def test_empty_landing_zone_creates_empty_table(lake, zone):
    bronze = lake.table(HISTORY_BRONZE)
    ingest_requests(bronze, zone.landing, FIRST_RUN)
    assert bronze.read().columns == [
        *REQUEST_COLUMNS,
        "input_file_name",
        "processed_time",
    ]
    assert_rows(bronze.read())


def test_ingests_file_with_old_modification_time(spark, lake, tmp_path):
    zone = FolderZone(spark, tmp_path / "landing")
    bronze = lake.table(HISTORY_BRONZE)
    zone.land(make_request_files(1))
    ingest_requests(bronze, zone.landing, FIRST_RUN)
    zone.land(make_request_files(2))
    os.utime(zone.folder / request_path(2), (10**9, 10**9))
    ingest_requests(bronze, zone.landing, SECOND_RUN)
    assert bronze.read().count() == 2


def test_file_outside_listing_window_is_deferred_until_full_listing(
    spark, lake, tmp_path
):
    zone = FolderZone(spark, tmp_path / "landing")
    bronze = lake.table(HISTORY_BRONZE)
    days = {1: "2022/09/29", 2: "2022/09/30", 3: "2022/10/01"}
    zone.land(
        {
            request_path(request_id, day=day): make_request_json(request_id)
            for request_id, day in days.items()
        }
    )
    recent_landing = replace(
        zone.landing, listed_days=trailing_days(date(2022, 10, 2), 3)
    )
    ingest_requests(bronze, recent_landing, FIRST_RUN)
    ingest_requests(bronze, zone.landing, SECOND_RUN)
    assert ingest_requests(bronze, recent_landing, SECOND_RUN) == []
    actual_df = bronze.read().select("profile_id", "processed_time")
    assert_rows(actual_df, ("1", SECOND_RUN), ("2", FIRST_RUN), ("3", FIRST_RUN))


def test_ingests_exactly_once_after_crash_between_batches_and_compaction(
    lake, zone, monkeypatch
):
    for request_id in range(3):
        zone.land(make_request_files(request_id))
    bronze = lake.table(HISTORY_BRONZE)
    landing = replace(zone.landing, files_per_batch=1)
    crash_after(monkeypatch, "append", calls=2)
    with pytest.raises(SimulatedCrash):
        ingest_requests(bronze, landing, FIRST_RUN)
    assert compact(bronze).files_after == 1
    ingest_requests(bronze, landing, FIRST_RUN)
    assert_rows(
        read_loaded_requests(bronze),
        *[(f"{n}.json", str(n), FIRST_RUN) for n in range(3)],
    )


def test_packing_preserves_lines_without_duplicates(spark, lake, tmp_path):
    zone = FolderZone(spark, tmp_path / "landing")
    packed = LandingTable(spark, str(tmp_path / "packed"))
    bronze = lake.table(HISTORY_BRONZE)
    for files in (
        {request_path("a b"): f"{make_request_json(1)}\r\n{make_request_json(2)}"},
        make_request_files(3),
        {},
    ):
        zone.land(files)
        pack_landing(zone.landing, packed)
        ingest_requests(bronze, packed, FIRST_RUN)
    assert packed.files().count() == 2
    truncated_mtime = {"modified_time": F.date_trunc("second", "modified_time")}
    assert_same_rows(packed.files(), zone.landing.files().withColumns(truncated_mtime))
    expected_lines_df = zone.landing.lines(REQUEST_GLOB).withColumns(truncated_mtime)
    assert_same_rows(packed.lines(REQUEST_GLOB), expected_lines_df)
    assert_rows(bronze.read().select("profile_id"), ("1",), ("2",), ("3",))


def test_landing_folder_lists_all_files_with_url_encoded_paths(spark, lake, tmp_path):
    zone = FolderZone(spark, tmp_path / "a landing")
    bronze = lake.table(HISTORY_BRONZE)
    encoded_names = {
        "_u": "_u",
        ".d": ".d",
        "a b": "a%20b",
        "100%20é": "100%2520%C3%A9",
        "{x}": "%7Bx%7D",
    }
    zone.land(
        {
            request_path(name, customer="_1"): make_request_json(1)
            for name in encoded_names
        }
    )
    zone.land(
        {
            request_path("empty"): "",
            f"copy/{request_path('c')}": make_request_json(1),
            "_stray.gz": "x",
        }
    )
    landing = replace(zone.landing, known_as=ROOT)
    ingest_requests(bronze, landing, FIRST_RUN)
    paths = [
        *(request_path(name, "_1") for name in encoded_names.values()),
        f"copy/{request_path('c')}",
    ]
    assert_rows(
        bronze.read().select("input_file_name"),
        *[(f"{ROOT}/{path}",) for path in paths],
    )
    audit_df = audit_files(landing.files()).select("feed", "files", "empty_files")
    assert_rows(audit_df, ("recommendation", 7, 1), ("other", 1, 0))


def test_failed_pack_commits_nothing_and_reads_prune_partitions(
    spark, tmp_path, monkeypatch
):
    zone = FolderZone(spark, tmp_path / "landing")
    packed = LandingTable(spark, f"{tmp_path}/packed")
    zone.land(
        {request_path("_a"): "{}", "api_requests/start-session/2022/09/30/b.json": "{}"}
    )
    pack_landing(zone.landing, packed)
    zone.land(
        {
            request_path("late", day="2022/07/01"): "",
            request_path("x", day="2022/02/30"): "",
        }
    )
    crash_after(monkeypatch, "parquet", DataFrameWriter)
    with pytest.raises(SimulatedCrash):
        pack_landing(zone.landing, packed)
    assert packed.files().count() == 2
    pack_landing(zone.landing, packed)
    assert_rows(
        packed.stored().select("feed", "folder_date", "packed_in_run"),
        ("recommendation", date(2022, 9, 30), 1),
        ("start-session", date(2022, 9, 30), 1),
        ("recommendation", date(2022, 7, 1), 2),
        ("recommendation", None, 2),
    )
    # Corrupt all other feed/date partitions so the read fails unless they are pruned.
    for file in (tmp_path / "packed").rglob("*.parquet"):
        if "feed=recommendation/folder_date=2022-09-30" not in str(file):
            file.write_bytes(b"not parquet")
    assert (
        packed.lines(build_folder_pattern(REQUEST_GLOB, date(2022, 9, 30))).count() == 1
    )


def test_incremental_ingest_does_not_scan_older_bronze_files(spark, lake, tmp_path):
    create_bronze_df(spark, {"name": 0}).write.parquet(str(tmp_path / "earlier"))
    lake.catalog.register(HISTORY_BRONZE, str(tmp_path / "earlier"))
    zone = TableZone(spark, tmp_path / "landing")
    bronze = lake.table(HISTORY_BRONZE)
    zone.land(make_request_files(1))
    ingest_requests(bronze, zone.landing, FIRST_RUN)
    # Corrupt the older bronze files so any attempt to read them fails.
    for file in (tmp_path / "earlier").glob("*.parquet"):
        file.write_bytes(b"not parquet")
    zone.land(make_request_files(0, 1, 2))
    appended_parts = ingest_requests(bronze, zone.landing, SECOND_RUN)
    assert_rows(bronze.read_parts(appended_parts).select("profile_id"), ("2",))


def test_reload_of_rewritten_files_resumes_after_crash(
    spark, lake, tmp_path, monkeypatch
):
    zone = FolderZone(spark, tmp_path / "landing")
    landing = replace(zone.landing, known_as=ROOT)
    bronze = lake.table(HISTORY_BRONZE)
    bronze_rows = [
        {"name": n, "profile_id": "0", "orders": [{}], "processed_time": FIRST_RUN}
        for n in range(4)
    ]
    bronze.append(create_bronze_df(spark, *bronze_rows, bronze_rows[0]))
    rebuild_silver(lake)
    zone.land(
        {
            **make_request_files(2, 3, 4),
            request_path(0): make_request_json(7),
            request_path(1): "",
        }
    )
    mtimes = [SECOND_RUN, SECOND_RUN, FIRST_RUN, utc("2022-09-30 18:00:01"), SECOND_RUN]
    for request_id, mtime in enumerate(mtimes):
        os.utime(zone.folder / request_path(request_id), (mtime.timestamp(),) * 2)

    crash_after(monkeypatch, "overwrite")
    with pytest.raises(SimulatedCrash):
        reload_rewritten(lake, landing, SECOND_RUN)
    report_df = build_reload_report(lake, reload_rewritten(lake, landing, SECOND_RUN))
    assert_rows(
        report_df.select(file_name(F.col("input_file_name")), *report_df.columns[1:5]),
        ("0.json", True, 1, 1, SECOND_RUN),
        ("1.json", True, 0, 0, None),
        *[(name, False, 1, 1, FIRST_RUN) for name in ("2.json", "3.json")],
    )
    versions = bronze.versions()
    assert_rows(reload_rewritten(lake, landing, SECOND_RUN))
    assert bronze.versions() == versions
    assert [part.rows for part in ingest_requests(bronze, landing, SECOND_RUN)] == [1]
    assert_same_rows(catch_up_silver(lake).read(), to_silver(bronze.read()))


def test_nested_and_stringified_orders_produce_same_silver_rows(lake, zone):
    orders = [
        {"order_id": 1, "products": [{"sku": "é", "quantity": 2}], "refrigerant": 1.5}
    ]
    json_lines = [
        json.dumps({"orders": value}) for value in (orders, json.dumps(orders))
    ]
    zone.land({request_path("a"): "\n".join(json_lines)})
    refresh_history(lake, zone.landing, FIRST_RUN, HistorySettings(any_root=True))
    silver_df = flatten(lake.catalog.read(HISTORY_SILVER))
    row = ("1", '[{"sku":"é","quantity":2}]', "1.5", "17")
    assert_rows(
        silver_df.select("order_id", "products", "refrigerant", "customer_id"), row, row
    )


def test_full_and_incremental_refreshes_can_be_interleaved(spark, lake, tmp_path):
    existing_bronze_path = str(tmp_path / "earlier")
    create_bronze_df(spark, {"orders": [{"order_id": 0}] * 2}).write.parquet(
        existing_bronze_path
    )
    lake.catalog.register(HISTORY_BRONZE, existing_bronze_path)
    zone = TableZone(spark, tmp_path / "landing")
    rebuild_silver(lake)
    for request_id, incremental in enumerate([True, True, False, True], start=1):
        zone.land(make_request_files(request_id))
        refresh_history(
            lake, zone.landing, FIRST_RUN, HistorySettings(incremental=incremental)
        )
        assert_same_rows(
            catch_up_silver(lake).read(), to_silver(lake.catalog.read(HISTORY_BRONZE))
        )
    assert lake.catalog.read(HISTORY_SILVER).count() == 6


def test_silver_catch_up_does_not_scan_files_processed_by_rebuild(spark, lake):
    bronze = lake.table(HISTORY_BRONZE)
    bronze.append(create_bronze_df(spark, {"orders": [{"order_id": 1}]}))
    silver = catch_up_silver(lake)
    [old_file] = bronze.read().inputFiles()
    bronze.append(create_bronze_df(spark, {"orders": [{"order_id": 2}]}))
    # Corrupt the already processed bronze file so any attempt to read it fails.
    with open(old_file.removeprefix("file://"), "wb") as file:
        file.write(b"not parquet")
    catch_up_silver(lake)
    assert_rows(flatten(silver.read()).select("order_id"), ("1",), ("2",))


def test_pretty_printed_requests_are_recovered(spark):
    # Synthetic files; only the first contains a complete request spanning multiple lines.
    contents = {
        "pretty": '{\r\n  "orders": [{},\n {}],\n  "profile_id": 5\n}\n',
        "one line": f"\n{make_request_json(1)}\n\n",
        "two requests": f"{make_request_json(1)}\n{make_request_json(2)}",
        "cut": '{\n  "profile_id": 5,\n',
    }
    rows = [
        (f"{ROOT}/{request_path(name)}", content) for name, content in contents.items()
    ]
    non_request_file = (f"{ROOT}/a.json", contents["pretty"])
    files_df = create_df(spark, "path string, content string", *rows, non_request_file)
    recovered_df = recover_multiline_requests(files_df).select(
        "path", "orders", "profile_id", "recommendations"
    )
    assert rows_of(recovered_df) == [(rows[0][0], "[{},\n {}]", "5", 2)]
