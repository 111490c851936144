"""Ingestion with schema evolution for the session and failed-request API log feeds."""

import logging
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from coldlake.functions.evaluation import evaluate_once
from coldlake.functions.json import get_member, members, object_keys, string_struct_type
from coldlake.functions.text import column
from coldlake.lake import Part, Table
from coldlake.sources.landing import Landing
from coldlake.streaming.runner import append_stream

log = logging.getLogger(__name__)

SESSIONS_TABLE = "sessions"
FAILURES_TABLE = "failed_requests"

# A wider schema suggests the producer puts data in its JSON keys. It still loads, with a warning.
_WIDE_SCHEMA_THRESHOLD = 1000

_KEY_COMMENT_PREFIX = "JSON key: "


def ingest_with_schema_evolution(
    table: Table, landing: Landing, glob: str
) -> list[Part]:
    """Append a feed with one string column per top-level JSON key, plus ``input_file_name``.

    New keys in a batch add columns, which read as null in existing rows without a rewrite.
    The table schema is the only record of known keys between runs.
    """

    def parse_batch(lines_df: DataFrame) -> DataFrame:
        existing_mapping = get_columns_by_key(table.read()) if table.exists() else {}
        columns_by_key = _extend_column_mapping(
            existing_mapping, _collect_json_keys(lines_df)
        )
        if len(columns_by_key) > _WIDE_SCHEMA_THRESHOLD:
            log.warning(
                "%s has %d columns; are there data in its keys?",
                table.name,
                len(columns_by_key),
            )
        keys = F.lit(list(columns_by_key)).cast("array<string>")
        values = F.transform(keys, lambda key: get_member(F.col("members"), key))
        columns = [
            _key_column(index, *item)
            for index, item in enumerate(columns_by_key.items())
        ]
        return (
            lines_df.select(
                "path", evaluate_once(members(F.col("line"))).alias("members")
            )
            .select("path", evaluate_once(values).alias("values"))
            .select(F.col("path").alias("input_file_name"), *columns)
        )

    appended_parts = append_stream(
        table, landing.stream(glob, table.checkpoint), parse_batch
    )
    table.create(string_struct_type(["input_file_name"]))
    return appended_parts


def get_columns_by_key(feed_df: DataFrame) -> dict[str, str]:
    """Map each JSON key to its column name in a feed table."""
    fields = [field for field in feed_df.schema if field.name != "input_file_name"]
    return {_get_json_key(field): field.name for field in fields}


def select_keys(feed_df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Select the source path and the given JSON keys. Missing keys become null columns."""
    columns_by_key = get_columns_by_key(feed_df)
    null_col = F.lit(None).cast("string")
    return feed_df.select(
        "input_file_name",
        *[
            (column(columns_by_key[key]) if key in columns_by_key else null_col).alias(
                key
            )
            for key in keys
        ],
    )


def summarize_schema_evolution(
    feed_df: DataFrame, key_history: Sequence[Collection[str]] = ()
) -> DataFrame:
    """Return the run that added each JSON key, with its non-null and null row counts.

    Args:
        feed_df: The feed table after the latest run.
        key_history: The table's keys after each earlier run.
    """

    def build_key_stats(key: str, column_name: str) -> Column:
        added_in_run = 1 + sum(key not in keys for keys in key_history)
        non_null_count = F.count(column(column_name))
        return F.struct(
            F.lit(key),
            F.lit(added_in_run),
            non_null_count,
            F.count("*") - non_null_count,
        )

    key_stats = F.array(
        *[build_key_stats(*item) for item in get_columns_by_key(feed_df).items()]
    )
    stats_schema = (
        "column_name: string, added_in_run: int, filled_rows: bigint, null_rows: bigint"
    )
    return feed_df.agg(
        key_stats.cast(f"array<struct<{stats_schema}>>").alias("keys")
    ).select(F.inline("keys"))


def _collect_json_keys(lines_df: DataFrame) -> list[str]:
    keys_df = lines_df.select(F.explode(object_keys(F.col("line")))).distinct()
    return sorted(key for (key,) in keys_df.collect())


def _extend_column_mapping(
    existing_mapping: dict[str, str], keys: Iterable[str]
) -> dict[str, str]:
    """Map new keys to column names, appending underscores to avoid case-insensitive collisions."""
    columns_by_key = dict(existing_mapping)
    used_names = {"", "input_file_name", *map(str.lower, existing_mapping.values())}
    for key in keys:
        if key not in columns_by_key:
            column_name = key
            while column_name.lower() in used_names:
                column_name += "_"
            columns_by_key[key] = column_name
            used_names.add(column_name.lower())
    return columns_by_key


def _key_column(index: int, key: str, column_name: str) -> Column:
    metadata = {} if column_name == key else {"comment": _KEY_COMMENT_PREFIX + key}
    return F.col("values")[index].alias(column_name, metadata=metadata)


def _get_json_key(field: StructField) -> str:
    comment = field.metadata.get("comment", "")
    return (
        comment.removeprefix(_KEY_COMMENT_PREFIX)
        if comment.startswith(_KEY_COMMENT_PREFIX)
        else field.name
    )
