"""Shared test helpers for building small inputs and comparing results as multisets of rows."""

import json
import math
import re
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from coldlake.declared import REQUEST_COLUMNS
from coldlake.lake import Table
from coldlake.plain_sql import sql_for
from coldlake.runtime import create_report_df
from coldlake.sources.landing import LandingFolder, LandingTable

ROOT = "abfss://lake@store.example/landing"
BRONZE_SCHEMA = ", ".join(
    ["input_file_name string", *(f"{name} string" for name in REQUEST_COLUMNS)]
    + ["processed_time timestamp"]
)

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
}


class SimulatedCrash(Exception):
    """Raised by a test to simulate a job crash."""


class FolderZone:
    """A test landing zone backed by files on disk."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.folder = folder
        self.landing = LandingFolder(spark, str(folder))

    def land(self, files):
        for path, content in files.items():
            (self.folder / path).parent.mkdir(parents=True, exist_ok=True)
            (self.folder / path).write_bytes(content.encode())


class TableZone:
    """A test landing zone backed by a table, with one Parquet file per batch."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.folder = folder
        self.landing = LandingTable(spark, str(folder))

    def land(self, files):
        columns = {
            "path": [f"{ROOT}/{path}" for path in files],
            "modified_time": [datetime.now(UTC)] * len(files),
            "content": list(files.values()),
        }
        pq.write_table(pa.table(columns), self.folder / f"{uuid4().hex}.parquet")


def create_df(spark, schema, *rows):
    """Create a DataFrame from a DDL schema string and rows."""
    return create_report_df(spark, rows, schema)


def request_path(name, customer=17, kind="SINGLE", day="2022/09/30"):
    """Return the path of a request log, relative to the landing root."""
    return f"_v2/request_logging/{customer}/RECOMMENDATION_REQUEST/{kind}/{day}/{name}.json"


def create_bronze_df(spark, *requests):
    """Create bronze requests from dicts. ``orders`` may be a list, and ``name`` sets the path."""

    def build_row(name="a", customer=17, processed_time=None, **fields):
        texts = [fields.get(column) for column in REQUEST_COLUMNS]
        texts = [json.dumps(text) if isinstance(text, list) else text for text in texts]
        processed_at = processed_time or utc("2022-09-30 18:00")
        return f"{ROOT}/{request_path(name, customer)}", *texts, processed_at

    return create_df(
        spark, BRONZE_SCHEMA, *[build_row(**request) for request in requests]
    )


def crash_after(monkeypatch, method_name, owner=Table, calls=1):
    """Patch a method to raise ``SimulatedCrash`` once, after it has completed ``calls`` calls."""
    original = getattr(owner, method_name)
    results = []

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        results.append(result)
        if len(results) == calls:
            raise SimulatedCrash
        return result

    monkeypatch.setattr(owner, method_name, wrapper)


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def naive_datetime(text):
    return datetime.fromisoformat(text)


def rows_of(df):
    """Collect a DataFrame's rows as tuples, converting timezone-aware timestamps to UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_to_utc, row)) for row in zip(*columns, strict=True)]


def rows_per_task(df):
    """Count the rows in each output partition, i.e. per task of the final stage."""
    return Counter(
        task for *_, task in rows_of(df.withColumn("task", F.spark_partition_id()))
    )


def assert_rows(df, *expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert Counter(map(repr, rows_of(df))) == Counter(map(repr, expected))


def assert_same_rows(one, other):
    """Assert that two DataFrames have the same columns, types and rows."""
    assert one.dtypes == other.dtypes
    assert_rows(one, *rows_of(other))


def evaluate(spark, column_fn, texts):
    """Apply a column function to each text and return the results in input order."""
    indexed_df = create_df(spark, "place int, text string", *enumerate(texts))
    results = rows_of(indexed_df.select("place", column_fn(F.col("text"))))
    return [value for _, value in sorted(results)]


def read_exported_rows(data_dir, table_name):
    """Read an exported table as a list of dicts, without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_landing_lines(data_dir, suffix_glob):
    """Return (path, line) for each non-blank line in files whose path suffix matches the glob."""
    pattern = re.compile(re.escape(suffix_glob).replace(r"\*", "[^/]*") + "$")
    return [
        (file["path"], line)
        for file in read_exported_rows(data_dir, "landing_files")
        if pattern.search(file["path"])
        for line in re.split("\r\n|\r|\n", file["content"])
        if line.strip(" \t")
    ]


def parsed_object(text):
    """Parse the text into a dict, or return None if it is not exactly one valid JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_raw_members(text):
    """Return a JSON object's values by key: strings unquoted, null as None, others as raw JSON."""
    members, decoder, pos = {}, json.JSONDecoder(), 0
    if not parsed_object(text):
        return members
    while delimiter := re.compile(r"\s*[{,]\s*").match(text, pos):
        key, pos = decoder.raw_decode(text, delimiter.end())
        start = re.compile(r"\s*:\s*").match(text, pos).end()
        value, pos = decoder.raw_decode(text, start)
        members[key] = (
            value if value is None or isinstance(value, str) else text[start:pos]
        )
    return members


def run_sql(data_dir, sql):
    """Run DuckDB SQL on the exported tables and return the (name, type) pairs and the rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        rows = connection.execute(sql).fetchall()
        return [(name, str(dtype)) for name, dtype, *_ in connection.description], rows


def assert_matches_sql(spark, query, data_dir):
    """Assert that a query returns the same columns, types and rows as its reference SQL."""
    assert_rows_match_sql(query(spark, data_dir), sql_for(query), data_dir)


def assert_rows_match_sql(df, sql, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as ``sql`` run on an export."""
    expected_schema, expected = run_sql(data_dir, sql)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert actual_schema == expected_schema

    actual = sorted(
        (tuple(map(_strip_timezone, row)) for row in rows_of(df)), key=_row_sort_key
    )
    assert len(actual) == len(expected)
    pairs = zip(actual, sorted(expected, key=_row_sort_key), strict=True)
    assert [pair for pair in pairs if not all(map(_values_match, *pair))][:3] == []


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_utc(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [repr(value) for value in row]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other
