"""Test queries that join or sort by key on a skewed export where one key has a third of the rows.

The session simulates a large cluster: broadcasts are disabled and hot keys are split or sliced.
"""

from shutil import copyfile

import duckdb
import pytest

from coldlake.operators import skew
from coldlake.query_index import QUERIES
from tests.support import assert_matches_sql, run_sql

KEYED_QUERIES = [
    "customer_daily_usage",
    "distinct_requests",
    "failure_bursts",
    "ingest_run_ledger",
    "keyset_page_bounds",
    "merge_duplicate_keys",
    "merge_outcome_counts",
    "order_extract_overlap",
    "order_reship_roots",
    "order_status_history",
    "orders_change_feed",
    "orders_reconcile",
    "orders_repair",
    "recommendation_changes",
    "refrigerant_by_temperature",
    "shipment_recommendation_outcome",
    "stream_hourly_requests",
    "unanswered_orders",
    "upsert_orders",
    "upsert_orders_stream",
]

# Column replacements that turn every second row (row number n) into an extra row for the hot order.
HOT_ROWS = {
    "bronze_orders": "'{order}' AS id",
    "bronze_requests": r"""
        regexp_replace(input_file_name, 'logging/\d+(.*)/.*', 'logging/17\1/hot.json')
            AS input_file_name,
        regexp_replace(orders, '"order_id":\d+', '"order_id":{order}', 'g') AS orders
    """,
    "order_extracts": "{order}::BIGINT AS id, DATE '2022-01-01' + to_hours(n) AS extract_time",
    "src_orders": "5000000000 + n AS id, {order}::BIGINT AS reship_of_id",
    "src_shipments": "5000000000 + n AS id, {order}::BIGINT AS order_id",
}


@pytest.fixture(scope="module")
def hot_export(data_root, tmp_path_factory):
    """Create an export with one directory per table and the hot order's rows in separate files."""
    source_dir = data_root / "sf0.01"
    export_dir = tmp_path_factory.mktemp("hot_export")
    _, [(order_id,)] = run_sql(
        source_dir, "SELECT arg_max(id, modified_datetime) FROM src_orders"
    )
    for table_path in source_dir.glob("*.parquet"):
        (export_dir / table_path.name).mkdir()
        copyfile(table_path, export_dir / table_path.name / "usual.parquet")
        if replacements := HOT_ROWS.get(table_path.stem):
            duckdb.sql(f"""
                SELECT * EXCLUDE (n) REPLACE ({replacements.format(order=order_id)})
                FROM (SELECT *, row_number() OVER () AS n FROM '{table_path}')
                WHERE n % 2 = 0
            """).write_parquet(str(export_dir / table_path.name / "hot.parquet"))
    return str(export_dir)


@pytest.mark.parametrize("name", KEYED_QUERIES)
def test_query_matches_sql_on_skewed_data(large_cluster, hot_export, monkeypatch, name):
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 0)
    assert_matches_sql(large_cluster, QUERIES[name], hot_export)
