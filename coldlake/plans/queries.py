"""Load jobs that run against an export. Each writes to a scratch lake and returns the result."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from coldlake.declared import (
    HISTORY_BRONZE,
    HISTORY_SILVER,
    RECOMMENDATION_FIELDS,
    UPSERTED_TABLES,
)
from coldlake.lake import Lake, Part
from coldlake.lake.compaction import compact
from coldlake.operators.recommendations import flatten
from coldlake.plans.history import HistorySettings, rebuild_silver, refresh_history
from coldlake.plans.loads import load_tables, build_load_plan
from coldlake.plans.nightly import RunSettings, run_nightly
from coldlake.plans.reloads import build_reload_report, reload_rewritten
from coldlake.plans.reports import (
    BUSINESS_REPORTS,
    publish_reports,
    compute_published_totals,
)
from coldlake.plans.snapshots import (
    COLUMN_RULES,
    ColumnRules,
    to_bronze,
    get_column_rules,
    load_snapshot,
)
from coldlake.plans.upserts import load_changes, load_differences
from coldlake.quality.history import reconcile_layers
from coldlake.sources.changes import ChangeWindow
from coldlake.sources.export import EXPORT_DATE, EXPORT_TIME, NIGHTLY_WINDOW, Export


def lakehouse_full_run(
    spark: SparkSession, data_dir: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Run the nightly pipeline and return row and column counts for every registered table."""
    export = Export(spark, data_dir)
    lake = export.lake(*UPSERTED_TABLES, HISTORY_BRONZE)
    return run_nightly(lake, export, export.landing(), RunSettings(run_time))


def nightly_reports(
    spark: SparkSession, data_dir: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Run the nightly pipeline, publish the business reports and return their control totals."""
    export = Export(spark, data_dir)
    lake = export.lake(*UPSERTED_TABLES, HISTORY_BRONZE)
    report_names = list(BUSINESS_REPORTS)
    run_nightly(lake, export, export.landing(), RunSettings(run_time))
    publish_reports(lake, run_time.date(), report_names)
    return compute_published_totals(lake, report_names)


def plan_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load plan without reading any table data."""
    return build_load_plan(Export(spark, data_dir))


def source_tables_load(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Load every source table by snapshot or upsert and return the load report."""
    export = Export(spark, data_dir)
    return load_tables(export.lake(*UPSERTED_TABLES), export, run_date)


def snapshot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the nine non-sensitive customer columns to bronze as strings."""
    return _run_snapshot(spark, data_dir, "customers")


def snapshot_integrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot integrations to bronze, replacing null ``required_fields`` with an empty string."""
    return _run_snapshot(spark, data_dir, "integrations")


def snapshot_warehouses_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot warehouse-carrier links to bronze. All-null columns are also cast to string."""
    return _run_snapshot(spark, data_dir, "warehouses_carriers")


def snapshot_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot shipments to bronze with all columns cast to string."""
    return _run_snapshot(spark, data_dir, "shipments")


def snapshot_shipments_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot shipments to bronze with the seven offset timestamps as local wall-clock times."""
    return _run_snapshot(
        spark, data_dir, "shipments", get_column_rules(local_shipment_times=True)
    )


def upsert_orders(
    spark: SparkSession, data_dir: str, window: ChangeWindow = NIGHTLY_WINDOW
) -> DataFrame:
    """Upsert recently changed orders by id and return the bronze table."""
    return _run_upsert(spark, data_dir, "orders", window)


def upsert_carrier_ziptable(
    spark: SparkSession, data_dir: str, window: ChangeWindow = NIGHTLY_WINDOW
) -> DataFrame:
    """Upsert recently refreshed carrier transit times by id and return the bronze table."""
    return _run_upsert(spark, data_dir, "carrier_ziptable", window)


def orders_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all missing or stale orders, regardless of age, and return the bronze table."""
    export = Export(spark, data_dir)
    target = export.lake("orders").table("orders")
    load_differences(target, export, "orders", NIGHTLY_WINDOW)
    return target.read()


def recommendation_silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from bronze, compact it and return one flat row per recommended option."""
    silver = rebuild_silver(Export(spark, data_dir).lake(HISTORY_BRONZE))
    compact(silver)
    return flatten(silver.read())


def silver_schema_widening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then rebuild it with ``carbon_grams`` added and ``line_haul_code`` retired."""
    lake = Export(spark, data_dir).lake(HISTORY_BRONZE)
    rebuild_silver(lake)
    retained_fields = [
        field for field in RECOMMENDATION_FIELDS if field != "line_haul_code"
    ]
    silver = rebuild_silver(
        lake, HistorySettings(fields=[*retained_fields, "carbon_grams"])
    )
    return flatten(silver.read()).select(
        "input_file_name", "order_id", "option_rank", "line_haul_code", "carbon_grams"
    )


def request_landing_to_silver(
    spark: SparkSession, data_dir: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Ingest new request logs into bronze and silver, and reconcile the layers per customer."""
    export = Export(spark, data_dir)
    lake = export.lake(HISTORY_BRONZE)
    return _reconcile_lake_layers(
        lake, refresh_history(lake, export.landing(), run_time)
    )


def silver_catch_up(
    spark: SparkSession, data_dir: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Build silver, incrementally load the new request logs and reconcile the layers."""
    export = Export(spark, data_dir)
    lake = export.lake(HISTORY_BRONZE)
    rebuild_silver(lake)
    settings = HistorySettings(incremental=True)
    return _reconcile_lake_layers(
        lake, refresh_history(lake, export.landing(), run_time, settings)
    )


def rewritten_requests_reload(
    spark: SparkSession, data_dir: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Reload request files modified after ingestion and return row counts per file."""
    export = Export(spark, data_dir)
    lake = export.lake(HISTORY_BRONZE)
    return build_reload_report(lake, reload_rewritten(lake, export.landing(), run_time))


def _reconcile_lake_layers(lake: Lake, appended: list[Part]) -> DataFrame:
    bronze = lake.table(HISTORY_BRONZE)
    silver_df = lake.catalog.read(HISTORY_SILVER)
    return reconcile_layers(bronze.read(), silver_df, bronze.read_parts(appended))


def _run_snapshot(
    spark: SparkSession, data_dir: str, name: str, rules: ColumnRules = COLUMN_RULES
) -> DataFrame:
    """Load and return a snapshot. An empty source writes no table and yields only its schema."""
    export = Export(spark, data_dir)
    target = export.lake().table(name)
    if load_snapshot(target, export, name, rules):
        return target.read()
    return to_bronze(export.table(f"src_{name}"), name, rules)


def _run_upsert(
    spark: SparkSession, data_dir: str, name: str, window: ChangeWindow
) -> DataFrame:
    export = Export(spark, data_dir)
    target = export.lake(name).table(name)
    load_changes(target, export, name, window)
    return target.read()
