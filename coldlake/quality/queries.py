"""Data quality queries that run on an export. Quarantine tables are written to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldlake.declared import UPSERTED_TABLES
from coldlake.lake.publishing import to_quarantine
from coldlake.operators.merge import find_duplicate_keys
from coldlake.operators.recommendations import parse_requests
from coldlake.operators.unions import union_with_labels
from coldlake.quality import history, landing, tables, upserts
from coldlake.runtime import repartition_if_small
from coldlake.sources.changes import ChangeWindow
from coldlake.sources.export import NIGHTLY_WINDOW, Export


def merge_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within each order extract and flag those that would fail its merge."""
    export = Export(spark, data_dir)
    extracts = export.table("order_extracts")
    return find_duplicate_keys(
        export.table("bronze_orders"), extracts, "id", "extract_time"
    )


def merge_outcome_counts(
    spark: SparkSession, data_dir: str, window: ChangeWindow = NIGHTLY_WINDOW
) -> DataFrame:
    """Dry-run the nightly upserts and count the rows they would insert, update or leave as is."""
    export = Export(spark, data_dir)
    return union_with_labels(
        {
            name: upserts.merge_outcome(*_read_source_and_bronze(export, name), window)
            for name in UPSERTED_TABLES
        }
    )


def orders_change_feed(
    spark: SparkSession, data_dir: str, window: ChangeWindow = NIGHTLY_WINDOW
) -> DataFrame:
    """Return every value that the nightly upsert would overwrite in bronze orders."""
    return upserts.change_feed(
        *_read_source_and_bronze(Export(spark, data_dir), "orders"), window
    )


def orders_reconcile(
    spark: SparkSession, data_dir: str, window: ChangeWindow = NIGHTLY_WINDOW
) -> DataFrame:
    """Find orders that still differ between bronze and the source after the nightly upsert."""
    return upserts.reconcile_after_upsert(
        *_read_source_and_bronze(Export(spark, data_dir), "orders"), window
    )


def lookback_coverage(
    spark: SparkSession, data_dir: str, window: ChangeWindow = NIGHTLY_WINDOW
) -> DataFrame:
    """Count the rows that different lookback lengths would read, repair and miss."""
    export = Export(spark, data_dir)
    return union_with_labels(
        {
            name: upserts.lookback_coverage(
                *_read_source_and_bronze(export, name), window
            )
            for name in UPSERTED_TABLES
        }
    )


def order_extract_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed, unchanged and duplicate rows in each order extract."""
    return upserts.measure_extract_overlap(
        Export(spark, data_dir).table("order_extracts")
    )


def orders_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bronze orders into their source types and quarantine rows that fail to parse."""
    export = Export(spark, data_dir)
    return tables.store_typed_orders(
        export.lake(), repartition_if_small(export.table("bronze_orders"))
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, distinct and float-formatted values in each upserted bronze column."""
    export = Export(spark, data_dir)
    table_names = [f"bronze_{name}" for name in UPSERTED_TABLES]
    return tables.profile_tables({name: export.table(name) for name in table_names})


def source_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the source tables that have no matching parent row."""
    export = Export(spark, data_dir)
    orphans = tables.find_orphan_references(lambda name: export.table(f"src_{name}"))
    return orphans.withColumn("reference", F.concat(F.lit("src_"), "reference"))


def unlinked_carrier_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse-carrier pairs that have shipments but no active link."""
    export = Export(spark, data_dir)
    links = export.table("src_warehouses_carriers")
    return tables.unlinked_carriers(export.table("src_shipments"), links)


def request_path_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse customer, kind, type and date from request log paths, and flag the ingestible ones."""
    return landing.parse_request_paths(Export(spark, data_dir).table("landing_files"))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, bytes and malformed lines per feed and day, including unrecognized files."""
    return landing.audit_files(Export(spark, data_dir).landing().files())


def landing_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed landing lines, which ingestion can only store as null rows."""
    export = Export(spark, data_dir)
    return to_quarantine(
        export.lake(), "bad_lines", landing.bad_lines(export.landing().files())
    )


def landing_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many days after their folder date each feed's files arrive."""
    return landing.summarize_arrival_delays(
        Export(spark, data_dir).table("landing_files")
    )


def recovered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pretty-printed files as multiline JSON and quarantine the recovered requests."""
    export = Export(spark, data_dir)
    recovered = landing.recover_multiline_requests(export.landing().files())
    return to_quarantine(export.lake(), "recovered_requests", recovered)


def feed_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the full schema of each API feed from all its files."""
    return landing.feed_schemas(Export(spark, data_dir).landing())


def api_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily failure rate per endpoint."""
    return landing.compute_failure_rates(Export(spark, data_dir).landing())


def request_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON keys that the declared request and recommendation schemas drop."""
    export = Export(spark, data_dir)
    return history.undeclared_keys(export.landing(), export.history())


def silver_lost_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze requests that produce no silver rows, with the reason for each."""
    export = Export(spark, data_dir)
    dropped_requests = history.find_dropped_requests(export.history())
    return to_quarantine(export.lake(), "lost_requests", dropped_requests).drop(
        "orders"
    )


def repeated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bronze requests, which inflate the history."""
    return history.find_duplicate_requests(
        Export(spark, data_dir).table("bronze_requests")
    )


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze requests into a table without retries, reloads or repeated lines."""
    export = Export(spark, data_dir)
    table = export.lake().table("distinct_requests", "silver")
    return table.overwrite(
        history.deduplicate_requests(export.table("bronze_requests"))
    )


def ingest_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, rows and late requests per ingestion run using the lineage columns."""
    return history.summarize_ingest_runs(
        parse_requests(Export(spark, data_dir).history())
    )


def unanswered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were included in a request but received no recommendation."""
    return history.unanswered_orders(Export(spark, data_dir).history())


def approx_payload_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and approximate cardinality of each recommendation field."""
    return history.profile_recommendation_fields(Export(spark, data_dir).history())


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between a request and its ingestion into bronze, per customer."""
    return history.estimate_ingest_lag(
        parse_requests(Export(spark, data_dir).table("bronze_requests"))
    )


def _read_source_and_bronze(export: Export, name: str) -> tuple[DataFrame, DataFrame]:
    return export.table(f"src_{name}"), export.table(f"bronze_{name}")
