from contextlib import suppress

import pytest

from coldlake import cli
from coldlake.analytics import queries as analytics
from coldlake.declared import HISTORY_BRONZE, HISTORY_SILVER, UPSERTED_TABLES
from coldlake.files import FileSystemClient
from coldlake.operators.recommendations import to_silver
from coldlake.operators.text import cast_to_strings
from coldlake.plain_sql import sql_for
from coldlake.plans.nightly import RunSettings, run_nightly
from coldlake.plans.queries import lakehouse_full_run, nightly_reports
from coldlake.plans.reports import BUSINESS_REPORTS, REPORTS, publish_reports
from coldlake.quality import queries as quality
from coldlake.query_index import QUERIES
from coldlake.sources.export import EXPORT_TIME, Export
from coldlake.streaming.queries import upsert_orders_stream
from tests.support import (
    FolderZone,
    SimulatedCrash,
    assert_rows,
    assert_rows_match_sql,
    assert_same_rows,
    create_df,
    request_path,
    rows_of,
    run_sql,
    crash_after,
)


def run(lake, export):
    return run_nightly(lake, export, export.landing(), RunSettings(EXPORT_TIME))


@pytest.fixture(scope="module")
def export(spark, small_export):
    return Export(spark, small_export)


@pytest.fixture(scope="module")
def finished(export):
    """Return a lake populated by one successful nightly run."""
    lake = export.lake(*UPSERTED_TABLES, HISTORY_BRONZE)
    lake.table("tokens").overwrite(create_df(export.spark, "id int", (1,)))
    run(lake, export)
    return lake


def test_nightly_run_is_idempotent(finished, export):
    _, expected = run_sql(export.folder, sql_for(lakehouse_full_run))
    assert_rows(run(finished, export), *expected)


@pytest.mark.parametrize(
    "published", [2, 8, 9, 10, 11], ids="loads origin paths bronze silver".split()
)
def test_rerun_recovers_from_crash(finished, export, monkeypatch, published):
    lake = export.lake(*UPSERTED_TABLES, HISTORY_BRONZE)
    crash_after(monkeypatch, "publish", FileSystemClient, published)
    with pytest.raises(SimulatedCrash):
        run(lake, export)
    run(lake, export)
    assert len(lake.catalog.names()) == 8
    for name in lake.catalog.names():
        assert_same_rows(lake.catalog.read(name), finished.catalog.read(name))


def test_lake_reports_match_source_reports(spark, export):
    lake = export.lake(HISTORY_BRONZE)
    run_nightly(lake, export, export.landing(), RunSettings(EXPORT_TIME))
    lake.table(HISTORY_BRONZE).overwrite(export.table("bronze_requests"))
    lake.table(HISTORY_SILVER).overwrite(to_silver(export.table("bronze_requests")))
    # Load the full table because the upsert skips the lane with id 0.
    lake.table("carrier_ziptable").overwrite(
        cast_to_strings(export.table("src_carrier_ziptable"))
    )

    row_counts = dict(rows_of(publish_reports(lake, analytics.MODEL_CUTOFF)))
    assert list(row_counts) == list(REPORTS)
    for name in BUSINESS_REPORTS:
        assert_rows_match_sql(
            lake.catalog.read(name), sql_for(QUERIES[name]), export.folder
        )
    scored = analytics.late_delivery_model(spark, export.folder)
    assert row_counts["late_delivery_risk"] == scored.count()
    with pytest.raises(ValueError, match="no such report: weather"):
        publish_reports(lake, analytics.MODEL_CUTOFF, ["weather"])


def test_control_totals_match_history_counts_after_nightly_run(spark, finished, export):
    totals = {
        row[:2]: row[2:] for row in rows_of(nightly_reports(spark, export.folder))
    }
    assert {report for report, _ in totals} == set(BUSINESS_REPORTS)
    bronze_count, silver_count = (
        finished.catalog.read(name).count() for name in (HISTORY_BRONZE, HISTORY_SILVER)
    )
    assert totals["customer_daily_usage", "requests"][1:] == (0, bronze_count)
    assert totals["recommendation_lane_check", "recommendations"][1:] == (
        0,
        silver_count,
    )
    assert totals["recommendations_typed", "request_id"][:2] == (silver_count, 0)


def test_lake_audits_match_export_quality_checks(spark, finished, export):
    lake = export.lake(HISTORY_BRONZE)
    for name in UPSERTED_TABLES:
        lake.catalog.register(name, finished.catalog.location(name))
    lake_args = ["--lake", lake.root, "--database", lake.catalog.database]
    cli.main(
        [
            "audit-source",
            *lake_args,
            "--export",
            export.folder,
            "--run-time",
            str(EXPORT_TIME),
        ]
    )
    cli.main(
        ["audit-logs", *lake_args, "--landing-table", export.path("landing_files")]
    )

    def read_orders_audit(name):
        return (
            lake.catalog.read(name).filter("table_name = 'orders'").drop("table_name")
        )

    reconciled = quality.orders_reconcile(spark, export.folder)
    assert_same_rows(read_orders_audit("source_disagreements"), reconciled)
    assert_rows(read_orders_audit("pending_changes"))
    assert_rows(
        read_orders_audit("pending_merge_outcomes").select("inserted", "changed"),
        (0, 0),
    )
    queries_by_table = {
        "unlinked_carriers": quality.unlinked_carrier_shipments,
        "feed_schemas": quality.feed_schema_inference,
        "undeclared_keys": quality.request_schema_drift,
        "bad_lines": quality.landing_bad_lines,
    }
    for name, query in queries_by_table.items():
        assert_same_rows(lake.catalog.read(name), query(spark, export.folder))


def test_cli_plan_register_and_drop_retired(lake, export, capsys):
    lake_args = ["--lake", lake.root, "--database", lake.catalog.database]
    cli.main(["plan", "--export", export.folder])
    for name, table in [
        ("tokens", "orders"),
        ("shops", "customers"),
        ("shops", "orders"),
    ]:
        cli.main(["register", *lake_args, name, export.path(f"src_{table}")])
    cli.main(["drop-retired", *lake_args])
    assert lake.catalog.names() == ["shops"]
    assert_same_rows(lake.catalog.read("shops"), export.table("src_customers"))
    assert "beta.carrier_ziptable" in capsys.readouterr().out


def test_cli_merges_extracts(export):
    lake = export.lake("orders")
    lake_args = ["--lake", lake.root, "--database", lake.catalog.database]
    cli.main(["extracts", *lake_args, "orders", export.path("order_extracts")])
    _, expected = run_sql(export.folder, sql_for(upsert_orders_stream))
    assert_rows(lake.catalog.read("orders"), *expected)


def test_cli_runs_nightly_pipeline_from_landing_files(
    spark, lake, export, tmp_path, capsys
):
    zone = FolderZone(spark, tmp_path / "landing")
    zone.land({request_path("a", customer=63): '{"orders": [{"order_id": 1}]}'})
    lake_args = ["--lake", lake.root, "--database", lake.catalog.database]
    log_args = [
        "--landing-table",
        str(tmp_path / "packed"),
        "--any-root",
        "--incremental",
    ]
    table_args = ["--export", export.folder, "--tables", "customers"]

    cli.main(["pack", str(zone.folder), str(tmp_path / "packed")])
    cli.main(
        [
            "nightly",
            *lake_args,
            *log_args,
            *table_args,
            "--run-time",
            "2022-09-30T13:00-05:00",
        ]
    )
    zone.land({request_path("b"): '{"orders": {"order_id": 2}}'})
    cli.main(["pack", str(zone.folder), str(tmp_path / "packed")])
    cli.main(["history", *lake_args, *log_args, "--run-time", "2022-09-30 18:00"])
    cli.main(["reports", *lake_args, "--any-root", "--only", "customer_daily_usage"])
    cli.main(["live", *lake_args, "--landing", str(zone.folder), "--any-root"])
    cli.main(["audit-logs", *lake_args, "--landing", str(zone.folder)])
    cli.main(["compact", *lake_args, "customers"])
    cli.main(["storage", *lake_args])

    silver = lake.catalog.read(HISTORY_SILVER).select("customer_id", "processed_time")
    assert_rows(silver, ("63", EXPORT_TIME), ("17", EXPORT_TIME))
    assert lake.catalog.read("customer_daily_usage").count() == 2
    assert_rows(
        lake.catalog.read("landing_audit").select("feed", "files"),
        ("recommendation", 2),
    )
    assert "superseded_folders" in capsys.readouterr().out


def test_cli_writes_query_result(spark, export, tmp_path):
    cli.main(
        [
            "query",
            "high_water_marks",
            export.folder,
            "--output",
            str(tmp_path / "marks"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "marks")).count() == 4


def test_cli_prints_all_result_rows(export, capsys):
    cli.main(["query", "recommendations_typed", export.folder])
    _, rows = run_sql(export.folder, sql_for(analytics.recommendations_typed))
    assert len(capsys.readouterr().out.splitlines()) == 1 + len(rows) > 400


def test_cli_load_requires_source(capsys):
    with suppress(SystemExit):
        cli.main(["load", "--lake", "anywhere"])
    assert "--jdbc-catalog --export is required" in capsys.readouterr().err
