"""Profile the fields observed in JSON records, including nested fields."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.functions.evaluation import evaluate_once
from coldlake.functions.json import is_object, json_shape


def profile_json_fields(
    df: DataFrame, keys: Sequence[str], json_col: str, seen_at_col: str
) -> DataFrame:
    """Return ``field_type``, ``records`` and ``first_seen`` per key and dotted ``field_path``.

    Null values and lines that are not JSON objects are skipped, and arrays are not traversed. A mix
    of long and double resolves to double; any other mix resolves to string. Records are grouped by
    shape first, so the Python UDF runs on each distinct shape rather than on each record.
    """
    shapes_df = (
        df.withColumn(
            "shape",
            evaluate_once(
                F.when(is_object(F.col(json_col)), json_shape(F.col(json_col)))
            ),
        )
        .groupBy(*keys, "shape")
        .agg(F.count("*").alias("records"), F.min(seen_at_col).alias("first_seen"))
        .filter(F.col("shape").isNotNull())
    )
    return (
        shapes_df.select(
            "*", F.explode(_types_by_path(F.col("shape"))).alias("field_path", "types")
        )
        .groupBy(*keys, "field_path")
        .agg(
            _common_type(F.array_distinct(F.flatten(F.collect_set("types")))).alias(
                "field_type"
            ),
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
        )
    )


def _common_type(types: Column) -> Column:
    return (
        F.when(F.size(types) == 1, types[0])
        .when(
            F.forall(types, lambda type_name: type_name.isin("long", "double")),
            "double",
        )
        .otherwise("string")
    )


def _types_by_path(shape: Column) -> Column:
    """Map each field path in a record to its types (several only when dotted keys collide)."""

    # Nested so that it is serialized with the task and executors need not import this package.
    @F.udf("map<string, array<string>>", useArrow=True)
    def infer_field_types(json_str):
        type_names = {
            dict: "object",
            list: "array",
            bool: "boolean",
            int: "long",
            float: "double",
        }
        path_types = {}
        stack = list(json.loads(json_str).items())
        while stack:
            path, value = stack.pop()
            if value is not None:
                path_types.setdefault(path, set()).add(
                    type_names.get(type(value), "string")
                )
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", child) for key, child in value.items()]
        return {path: sorted(types) for path, types in path_types.items()}

    return infer_field_types(shape)
