"""Compare estimates with exact results on inputs large enough to force sketch approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from coldlake.analytics.queries import approx_hot_destinations
from coldlake.declared import RECOMMENDATION_FIELDS
from coldlake.operators.recommendations import flatten, parse_requests, to_silver
from coldlake.operators.sketches import (
    estimate_cardinalities,
    find_frequent_values,
    estimate_quantiles,
)
from coldlake.quality.queries import approx_ingest_lag, approx_payload_cardinality
from coldlake.sources.export import Export
from coldlake.sources.queries import approx_scan_bounds
from tests.support import read_exported_rows, create_df, rows_of


def assert_near_rank(value, sorted_values, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.005 * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def assert_cardinalities(estimates, df):
    columns = dict(zip(df.columns, df.toArrow().columns, strict=True))
    assert sorted(name for name, *_ in estimates) == sorted(columns)
    for name, non_nulls, nulls, estimate in estimates:
        values = columns[name].drop_null()
        assert (non_nulls, nulls) == (len(values), columns[name].null_count)
        assert estimate == pytest.approx(
            len(values.unique()), rel=0.05, abs=2 if non_nulls else 0
        )


def assert_frequent(estimates, values, min_support=0.01):
    counts = Counter(value for value in values if value is not None)
    total = counts.total()
    assert {
        value for value, count in counts.items() if count >= min_support * total
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert counts[value] >= min_support / 2 * total
        assert abs(estimate - counts[value]) <= min_support / 4 * total + 1


def test_quantiles_of_ids_with_large_gap(spark):
    ids_df = spark.range(300_000, numPartitions=6).selectExpr(
        "id % 2 AS key",
        "CASE WHEN id % 11 > 0 THEN id + if(id > 100000, 1L << 62, 0) END AS value",
    )
    quantiles = [0.01, 0.5, 0.99]
    for key, count, estimates in rows_of(
        estimate_quantiles(ids_df, ["key"], "value", quantiles)
    ):
        sorted_values = sorted(
            value for row_key, value in rows_of(ids_df.dropna()) if row_key == key
        )
        assert count == len(sorted_values)
        for value, quantile in zip(estimates, quantiles, strict=True):
            assert_near_rank(value, sorted_values, quantile)


def test_cardinalities_handle_empty_strings_and_all_null_columns(spark):
    df = spark.range(200_000, numPartitions=6).selectExpr(
        "string(id) AS unique",
        "repeat(' ', int(id % 3)) AS blank",
        "string(NULL) AS unfilled",
    )
    assert_cardinalities(rows_of(estimate_cardinalities(df)), df)
    assert_cardinalities(rows_of(estimate_cardinalities(df.limit(0))), df.limit(0))


def test_finds_frequent_values_in_high_cardinality_column(spark):
    df = spark.range(300_000, numPartitions=6).selectExpr("""
        CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL WHEN id < 5000 THEN 'early'
            WHEN id > 297800 THEN 'just too rare' ELSE string(id) END AS code
        """)
    estimates = dict(rows_of(find_frequent_values(df, "code", 0.01)))
    assert set(estimates) == {"hot", "early"}
    assert_frequent(estimates, [code for (code,) in rows_of(df)])
    assert find_frequent_values(
        create_df(spark, "code string", (None,)), "code", 0.01
    ).isEmpty()


def test_scan_bounds_split_each_table_evenly(spark, data_dir):
    bounds = sorted(rows_of(approx_scan_bounds(spark, data_dir)))
    for table in ("src_orders", "src_carrier_ziptable", "src_shipments"):
        ids = sorted(row["id"] for row in read_exported_rows(data_dir, table))
        table_bounds = [
            (boundary, upper) for name, boundary, upper in bounds if name == table
        ]
        assert [boundary for boundary, _ in table_bounds] == list(range(1, 16))
        for boundary, upper in table_bounds:
            assert_near_rank(upper, ids, boundary / 16)


def test_ingest_lag_per_customer(spark, data_dir):
    requests_df = parse_requests(Export(spark, data_dir).table("bronze_requests"))
    timestamps_df = requests_df.select(
        "customer_id", "timestamp", "processed_time"
    ).dropna(subset="timestamp")
    lags = defaultdict(list)
    for customer_id, requested_at, processed_at in rows_of(timestamps_df):
        lag = processed_at.replace(microsecond=0) - requested_at.replace(microsecond=0)
        lags[customer_id].append(int(lag.total_seconds()))
    actual = rows_of(approx_ingest_lag(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        key: len(values) for key, values in lags.items()
    }
    for customer_id, _, *percentiles in actual:
        for value, quantile in zip(percentiles, (0.5, 0.95, 0.99), strict=True):
            assert_near_rank(value, sorted(lags[customer_id]), quantile)


def test_field_profile_and_hot_destinations(spark, data_dir):
    silver_df = flatten(to_silver(Export(spark, data_dir).table("bronze_requests")))
    profile = rows_of(approx_payload_cardinality(spark, data_dir))
    assert_cardinalities(profile, silver_df.select(*RECOMMENDATION_FIELDS))
    codes = [
        code for (code,) in rows_of(silver_df.select(F.col("destination_postal_code")))
    ]
    assert_frequent(dict(rows_of(approx_hot_destinations(spark, data_dir))), codes)


@pytest.mark.parametrize(
    "query", [approx_scan_bounds, approx_ingest_lag, approx_hot_destinations]
)
def test_empty_input_returns_no_estimates(spark, empty_export, query):
    assert rows_of(query(spark, empty_export)) == []
