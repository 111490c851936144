"""Streaming jobs run against an export. Each writes to a scratch lake and returns its output."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldlake.declared import (
    FAILURE_GLOB,
    HISTORY_BRONZE,
    REQUEST_COLUMNS,
    SESSION_GLOB,
)
from coldlake.functions.evaluation import evaluate_once
from coldlake.functions.json import get_member, members
from coldlake.sources.export import EXPORT_TIME, Export
from coldlake.streaming import feeds, live_tables, store_syncs
from coldlake.streaming.requests import ingest_requests


def request_bronze_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Ingest new request logs into bronze and return the new rows with their path and load time."""
    export = Export(spark, data_dir)
    bronze_table = export.lake(HISTORY_BRONZE).table(HISTORY_BRONZE)
    appended_parts = ingest_requests(bronze_table, export.landing(), run_time)
    return bronze_table.read_parts(appended_parts).select(
        *REQUEST_COLUMNS, "input_file_name", "processed_time"
    )


def store_sync_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest store-sync logs using one sample day's schema, returning nested columns as JSON."""
    export = Export(spark, data_dir)
    table = export.lake().table(store_syncs.STORE_SYNCS_TABLE)
    store_syncs.ingest_store_syncs(table, export.landing())
    return store_syncs.with_objects_as_json(table)


def session_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest session-start logs without a declared schema."""
    keys = (
        "sessionId",
        "customerId",
        "userName",
        "client",
        "env",
        "requestTime",
        "mfa",
        "locale",
    )
    return _ingest_schemaless_feed(
        Export(spark, data_dir), feeds.SESSIONS_TABLE, SESSION_GLOB, keys
    )


def failed_request_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the failure logs of all endpoints without a declared schema."""
    keys = (
        "env",
        "requestTime",
        "customerId",
        "statusCode",
        "requestBody",
        "retryAfter",
        "error",
    )
    failures_df = _ingest_schemaless_feed(
        Export(spark, data_dir), feeds.FAILURES_TABLE, FAILURE_GLOB, keys
    )
    return (
        failures_df.withColumn("error", evaluate_once(members(F.col("error"))))
        .withColumns(
            {
                f"error_{key}": get_member(F.col("error"), key)
                for key in ("type", "message")
            }
        )
        .drop("error")
    )


def upsert_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze orders after upserting the latest extracted record for each order."""
    export = Export(spark, data_dir)
    table = export.lake("orders").table("orders")
    live_tables.merge_extracts(table, export.stream("order_extracts"))
    return table.read()


def stream_hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct requests per customer and UTC hour."""
    export = Export(spark, data_dir)
    table = export.lake().table(live_tables.HOURLY_REQUESTS_TABLE, "silver")
    live_tables.count_hourly_requests(table, export.stream("bronze_requests"))
    return table.read()


def stream_latest_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest top-ranked recommendation for each order."""
    export = Export(spark, data_dir)
    table = export.lake().table(live_tables.BEST_RECOMMENDATIONS_TABLE, "silver")
    live_tables.track_best_recommendations(table, export.stream("bronze_requests"))
    return table.read()


def stream_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed calls per endpoint in sliding one-hour windows to reveal error spikes."""
    export = Export(spark, data_dir)
    table = export.lake().table(live_tables.FAILURE_COUNTS_TABLE, "silver")
    live_tables.count_failures(table, export.landing())
    return table.read()


def _ingest_schemaless_feed(
    export: Export, name: str, glob: str, keys: Sequence[str]
) -> DataFrame:
    table = export.lake().table(name)
    feeds.ingest_with_schema_evolution(table, export.landing(), glob)
    return feeds.select_keys(table.read(), keys)
