"""Quality checks on loaded tables: column profiling, referential integrity and type validation."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.declared import FOREIGN_KEYS
from coldlake.functions.text import column, read_amount, read_flag, parse_id, full_match
from coldlake.functions.times import read_clock, read_date
from coldlake.lake import Lake
from coldlake.lake.publishing import to_quarantine
from coldlake.operators.text import parse_with_errors, parse_columns
from coldlake.operators.unions import union_with_labels
from coldlake.runtime import materialize


def _parse_order_id(text: Column) -> Column:
    """Parse an id, also accepting the float format (``7.0``) that older loads wrote to bronze."""
    return parse_id(F.regexp_replace(text, r"\.0\z", ""))


# Parsers for bronze order columns. Unlisted columns are strings in the source as well.
ORDER_PARSERS = {
    "id": _parse_order_id,
    "customer_id": _parse_order_id,
    "integration_id": _parse_order_id,
    "warehouse_id": _parse_order_id,
    "requested_ship_date": read_date,
    "order_total": read_amount,
    "reship_of_id": _parse_order_id,
    "is_deleted": read_flag,
    "added_datetime": read_clock,
    "modified_datetime": read_clock,
}


def store_typed_orders(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Write valid orders to ``orders_typed`` and quarantine the rest with their raw values.

    Returns the typed rows of both tables. Values that fail to parse become null, and their column
    names are listed in ``bad_columns``.
    """
    is_valid = F.col("bad_columns") == ""
    original_if_invalid = F.when(~is_valid, F.col("original"))
    parsed_df = materialize(
        parse_with_errors(bronze, ORDER_PARSERS).withColumn(
            "original", original_if_invalid
        )
    )
    valid_df = parsed_df.filter(is_valid).select("typed.*")
    invalid_df = parsed_df.filter(~is_valid).select("original.*", "bad_columns")
    typed_df = lake.table("orders_typed", "silver").overwrite(valid_df)
    quarantined_df = parse_columns(
        to_quarantine(lake, "orders_unreadable", invalid_df), ORDER_PARSERS
    )
    return typed_df.withColumn("bad_columns", F.lit("")).unionByName(quarantined_df)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``profile_columns`` on each table and union the results, labeled by table name."""
    return union_with_labels({name: profile_columns(df) for name, df in tables.items()})


def profile_columns(df: DataFrame) -> DataFrame:
    """Count null, empty, distinct and float-formatted (``7.0``) values per column.

    All columns must be strings. Value counts are computed first, in a single scan, so each
    distinct value is checked only once.
    """
    unpivoted_df = df.select(
        F.posexplode(F.array(*map(column, df.columns))).alias("place", "value")
    )
    value_counts = unpivoted_df.groupBy("place", "value").agg(
        F.count("*").alias("copies")
    )
    column_positions = df.sparkSession.range(len(df.columns), numPartitions=1).toDF(
        "place"
    )
    value = F.col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))

    return (
        value_counts.unionByName(column_positions, allowMissingColumns=True)
        .groupBy(
            F.get(F.lit(df.columns), F.col("place").cast("int")).alias("column_name")
        )
        .agg(
            count_rows_where(F.lit(True)).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value == "").alias("empty_count"),
            F.count(value).alias("distinct_count"),
            count_rows_where(full_match(value, r"-?\d+\.0")).alias("float_spelled"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def find_orphan_references(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Run ``find_orphan_keys`` on every declared foreign key, labeled as ``table.column``.

    ``read_table`` takes a table name and returns the typed table.
    """
    get_table = cache(read_table)
    orphans_by_reference = {
        f"{child}.{foreign_key}": find_orphan_keys(
            get_table(child), foreign_key, get_table(parent)
        )
        for child, foreign_key, parent in FOREIGN_KEYS
    }
    return union_with_labels(orphans_by_reference, "reference")


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return foreign key values with no matching parent ``id``, with their child row counts."""
    key_counts = (
        child_df.filter(F.col(foreign_key).isNotNull())
        .groupBy(F.col(foreign_key).alias("missing_id"))
        .agg(F.count("*").alias("child_rows"), F.min("id").alias("first_child_id"))
    )
    return key_counts.join(
        parent_df.select(F.col("id").alias("missing_id")), "missing_id", "left_anti"
    )


def unlinked_carriers(shipments: DataFrame, links: DataFrame) -> DataFrame:
    """Find warehouse-carrier pairs that have shipments but no active link.

    The ``links`` output column counts the pair's inactive links, so 0 means it was never set up.
    """
    join_keys = ["warehouse_id", "carrier_code_id"]
    shipment_stats = (
        shipments.filter("is_deleted IS NOT TRUE")
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("shipments"),
            F.max("estimated_ship_date").alias("last_ship_date"),
        )
    )
    link_stats = links.groupBy(*join_keys).agg(
        F.count("*").alias("links"), F.max("is_active").alias("active")
    )
    return (
        shipment_stats.join(link_stats, join_keys, "left")
        .filter("active IS NOT TRUE")
        .select(*shipment_stats.columns, F.zeroifnull("links").alias("links"))
    )
