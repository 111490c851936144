"""Parse failure feed lines into failed calls, in both batch and streaming queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.functions.evaluation import evaluate_once
from coldlake.functions.json import parse_json_object, string_struct_type
from coldlake.functions.paths import endpoint_from_path
from coldlake.functions.text import full_match
from coldlake.functions.times import parse_timestamp


def parse_failed_calls(lines_df: DataFrame) -> DataFrame:
    """Return ``endpoint``, ``failed_at`` and ``server_error`` for lines with a valid timestamp."""
    record = parse_json_object(
        F.col("line"), string_struct_type(["requestTime", "statusCode"])
    )
    return (
        lines_df.select("path", evaluate_once(record).alias("record"))
        .select(
            endpoint_from_path(F.col("path")).alias("endpoint"),
            parse_timestamp(F.col("record.requestTime")).alias("failed_at"),
            full_match(F.col("record.statusCode"), r"5\d\d").alias("server_error"),
        )
        .filter("failed_at IS NOT NULL")
    )
