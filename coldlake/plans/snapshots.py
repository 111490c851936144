"""Full snapshots: a source table, as text, replaces the rows of its bronze table."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.declared import (
    CUSTOMER_COLUMNS,
    INTEGRATION_COLUMNS,
    SHIPMENT_OFFSET_TIMES,
)
from coldlake.functions.times import parse_local_timestamp
from coldlake.lake import Table
from coldlake.operators.schemas import SchemaConflictError
from coldlake.operators.text import cast_to_strings
from coldlake.sources.changes import Source

log = logging.getLogger(__name__)

ColumnRules = Mapping[str, Callable[[DataFrame], DataFrame]]


def shareable_customers(customers: DataFrame) -> DataFrame:
    """Customers without their private columns, which are then never read from the source."""
    return customers.select(*CUSTOMER_COLUMNS)


def filled_integrations(integrations: DataFrame) -> DataFrame:
    """The loaded integration columns, with missing required fields as empty text."""
    required = F.coalesce(F.col("required_fields"), F.lit(""))
    return integrations.withColumn("required_fields", required).select(
        *INTEGRATION_COLUMNS
    )


def local_time_shipments(shipments: DataFrame) -> DataFrame:
    """Shipments with their offset times as local wall-clock times, null where unreadable.

    Raises ``SchemaConflict`` unless they arrive as text. An instant has lost its offset.
    """
    types = shipments.select(*SHIPMENT_OFFSET_TIMES).dtypes
    if not_text := [name for name, kind in types if kind not in ("string", "void")]:
        raise SchemaConflictError(f"offset times must be text: {', '.join(not_text)}")
    clocks = {
        name: parse_local_timestamp(F.col(name)) for name in SHIPMENT_OFFSET_TIMES
    }
    return shipments.withColumns(clocks)


# What is done to a table before it becomes text. Tables without a rule are copied whole.
COLUMN_RULES: ColumnRules = {
    "customers": shareable_customers,
    "integrations": filled_integrations,
}


def get_column_rules(local_shipment_times: bool) -> ColumnRules:
    """The usual rules, with or without turning the shipments' offset times into local ones."""
    if local_shipment_times:
        return {**COLUMN_RULES, "shipments": local_time_shipments}
    return COLUMN_RULES


def to_bronze(
    rows: DataFrame, name: str, rules: ColumnRules = COLUMN_RULES
) -> DataFrame:
    """A source table as bronze holds it."""
    return cast_to_strings(rules[name](rows) if name in rules else rows)


def load_snapshot(
    target: Table, source: Source, name: str, rules: ColumnRules = COLUMN_RULES
) -> int:
    """Copy a source table and return its row count. An empty one leaves the target untouched."""
    rows = source.read(name)
    return 0 if rows is None else store_snapshot(target, to_bronze(rows, name, rules))


def store_snapshot(target: Table, rows: DataFrame) -> int:
    """Replace a table's rows and return their number, reporting a load that has none.

    Old columns stay and new ones are added. A change of type raises ``SchemaConflict``.
    """
    count = target.overwrite(rows, unless_empty=True).count()
    if not count:
        log.warning(
            "the snapshot for %s is empty; the table is left as it is", target.name
        )
    return count
