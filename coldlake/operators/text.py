"""Convert between typed tables and the all-string format stored in bronze."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType, TimestampType

from coldlake.functions.evaluation import evaluate_once
from coldlake.functions.text import column, quoted
from coldlake.functions.times import utc_clock

ColumnParsers = Mapping[str, Callable[[Column], Column]]

_to_json = partial(F.to_json, options={"timeZone": "UTC"})

# Types for which a plain string cast would depend on the session time zone or would not round-trip.
_STRING_FORMATTERS = {
    TimestampType: utc_clock,
    BinaryType: F.hex,
    ArrayType: _to_json,
    MapType: _to_json,
    StructType: _to_json,
}


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast every column to string so that a type change at the source cannot break a load.

    Integers become digits, decimals keep their scale, booleans become ``true`` or ``false``, and
    timestamps use yyyy-MM-dd HH:mm:ss plus any fractional seconds (in UTC if time zone aware).
    Nulls are preserved, and a ``NullType`` column becomes an all-null string column.
    """
    formatted_cols = {
        field.name: formatter(column(field.name))
        for field in df.schema
        if (formatter := _STRING_FORMATTERS.get(type(field.dataType)))
    }
    casts = [f"CAST({name} AS string) AS {name}" for name in map(quoted, df.columns)]
    return df.withColumns(formatted_cols).selectExpr(*casts)


def parse_columns(df: DataFrame, parsers: ColumnParsers) -> DataFrame:
    """Parse string columns, nulling invalid values. Columns without a parser are unchanged."""
    parsed_cols = {
        name: parsers[name](column(name)) for name in df.columns if name in parsers
    }
    return df.withColumns(parsed_cols)


def parse_with_errors(df: DataFrame, parsers: ColumnParsers) -> DataFrame:
    """Apply ``parse_columns``, keeping the details needed to quarantine invalid rows.

    Returns the ``typed`` and ``original`` structs, plus ``bad_columns``: the comma-separated names
    of the columns that failed to parse.
    """
    parse_errors = [
        F.when(
            F.col("original")[name].isNotNull() & F.col("typed")[name].isNull(), name
        )
        for name in df.columns
        if name in parsers
    ]
    return (
        parse_columns(df.withColumn("_original", F.struct("*")), parsers)
        .select(
            evaluate_once(F.struct(*map(quoted, df.columns))).alias("typed"),
            "_original",
        )
        .withColumnRenamed("_original", "original")
        .withColumn("bad_columns", F.concat_ws(",", *parse_errors))
    )
