"""Audit the lake against its sources and publish the findings as tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from coldlake.analytics.failures import find_failure_bursts
from coldlake.declared import (
    FAILURE_GLOB,
    HISTORY_BRONZE,
    NIGHTLY_DAYS_BACK,
    UPSERTED_TABLES,
)
from coldlake.lake import Lake
from coldlake.lake.publishing import publish, to_quarantine
from coldlake.operators.failures import parse_failed_calls
from coldlake.operators.unions import union_with_labels
from coldlake.quality import history, landing, tables, upserts
from coldlake.runtime import materialize
from coldlake.sources.changes import ChangeWindow, Source
from coldlake.sources.landing import Landing


def audit_source(
    lake: Lake, source: Source, run_date: date, days_back: int = NIGHTLY_DAYS_BACK
) -> DataFrame:
    """Reconcile upserted tables with the source, check referential integrity and count the findings.

    Each upserted table is read once in full, which loads the database more than any nightly run.
    """
    window = ChangeWindow(run_date, days_back)
    source_dfs = {name: materialize(source.read(name)) for name in UPSERTED_TABLES}
    bronze_dfs = {name: lake.table(name).read() for name in UPSERTED_TABLES}

    def read_source(name: str) -> DataFrame:
        return source_dfs[name] if name in source_dfs else source.read(name)

    def compare_tables(check: Callable[..., DataFrame], *args: object) -> DataFrame:
        results = {
            name: check(source_dfs[name], bronze_dfs[name], *args)
            for name in UPSERTED_TABLES
        }
        return union_with_labels(results)

    checks = {
        "source_disagreements": lambda: compare_tables(upserts.reconcile),
        "pending_merge_outcomes": lambda: compare_tables(upserts.merge_outcome, window),
        "pending_changes": lambda: compare_tables(upserts.change_feed, window),
        "lookback_coverage": lambda: compare_tables(upserts.lookback_coverage, window),
        "column_profile": lambda: tables.profile_tables(bronze_dfs),
        "orphan_references": lambda: tables.find_orphan_references(read_source),
        "unlinked_carriers": (
            lambda: tables.unlinked_carriers(
                read_source("shipments"), read_source("warehouses_carriers")
            )
        ),
    }
    return publish(lake, checks)


def audit_logs(lake: Lake, landing_zone: Landing) -> DataFrame:
    """Audit the landing zone, quarantine records that never reach silver and count the findings."""
    bronze_df = lake.table(HISTORY_BRONZE).read()
    files_df = landing_zone.files()
    checks = {
        "landing_audit": lambda: landing.audit_files(files_df),
        "landing_lateness": lambda: landing.summarize_arrival_delays(files_df),
        "overlooked_request_files": lambda: landing.parse_request_paths(
            files_df
        ).filter("NOT ingestible"),
        "feed_schemas": lambda: landing.feed_schemas(landing_zone),
        "api_failure_rates": lambda: landing.compute_failure_rates(landing_zone),
        "failure_bursts": lambda: find_failure_bursts(
            parse_failed_calls(landing_zone.lines(FAILURE_GLOB))
        ),
        "undeclared_keys": lambda: history.undeclared_keys(landing_zone, bronze_df),
    }
    quarantine_checks = {
        "bad_lines": lambda: landing.bad_lines(files_df),
        "recovered_requests": lambda: landing.recover_multiline_requests(files_df),
        "lost_requests": lambda: history.find_dropped_requests(bronze_df),
    }
    return publish(lake, checks).unionByName(
        publish(lake, quarantine_checks, to_quarantine)
    )
