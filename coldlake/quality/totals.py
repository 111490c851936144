"""Control totals that let downstream consumers verify they received a complete table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.functions.text import column
from coldlake.functions.times import ntz_to_utc_timestamp

_SECONDS_PER_DAY = 86_400

# Convert non-numeric types to numbers so they can be summed.
_NUMERIC_CONVERTERS = {
    "string": F.length,
    "boolean": lambda col: col.cast("int"),
    "date": lambda col: F.unix_date(col).cast("bigint") * _SECONDS_PER_DAY,
    "timestamp": F.unix_seconds,
    "timestamp_ntz": lambda col: F.unix_seconds(ntz_to_utc_timestamp(col)),
}


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and ``total`` per column of a flat table in one scan.

    Strings contribute their length, true contributes 1, and dates and timestamps contribute whole
    UTC epoch seconds. Integers are summed exactly, so their totals do not depend on row order.
    """

    def build_column_totals(name: str, dtype: str) -> Column:
        value = column(name)
        numeric_value = (
            _NUMERIC_CONVERTERS[dtype](value) if dtype in _NUMERIC_CONVERTERS else value
        )
        if dtype in _NUMERIC_CONVERTERS or dtype.endswith("int"):
            numeric_value = numeric_value.cast("decimal(20,0)")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.zeroifnull(F.sum(numeric_value).cast("double")).alias("total"),
        )

    column_totals = F.array(
        *[build_column_totals(name, dtype) for name, dtype in df.dtypes]
    )
    return df.agg(column_totals.alias("totals")).select(F.inline("totals"))
