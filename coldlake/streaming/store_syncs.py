"""Ingest the store-sync API log with a schema inferred from one sample day."""

import json
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldlake.declared import STORE_SYNC_GLOB
from coldlake.functions.evaluation import evaluate_once
from coldlake.functions.json import is_object, parse_json_object, string_struct_type
from coldlake.functions.paths import build_folder_pattern
from coldlake.functions.sampled import (
    Place,
    conform_to_schema,
    is_nested_at,
    parse_with_probe,
    disambiguate_field_names,
    string_field_paths,
)
from coldlake.lake import Part, Table
from coldlake.runtime import create_scratch_folder, clone_session
from coldlake.sources.landing import Landing
from coldlake.streaming.runner import append_stream

STORE_SYNCS_TABLE = "store_syncs"
SAMPLE_DAY = date(2022, 8, 30)

# Maps each nested column to its field path in the source record.
_NESTED_COLUMN_PATHS = {
    "requestParams": "requestParams",
    "details": "responseDetails.responseText.details",
}


class _SampledSchema(NamedTuple):
    """The sample's nested schema, and paths of fields that mix strings with objects or arrays."""

    schema: StructType
    mixed: list[Place]


def ingest_store_syncs(
    table: Table, landing: Landing, sample_day: date = SAMPLE_DAY
) -> list[Part]:
    """Append the store-sync feed, with request parameters and response details as nested columns.

    Their schema is inferred from the sample day on the first run and persisted with the table.
    Unknown keys are dropped; values of the wrong type and objects absent from the sample become
    null. When keys differ only in case, the later ones are disambiguated with underscores.
    """
    if not table.exists() and not table.lake.files.exists(_get_sample_path(table)):
        schema, mixed_paths = _infer_sampled_schema(landing, sample_day)
        table.lake.files.write_text(
            _get_sample_path(table), json.dumps([schema.jsonValue(), mixed_paths])
        )
    schema, mixed_paths = _load_sampled_schema(table)
    conformed_col = conform_to_schema(
        F.col("read.value"), F.col("read.probe"), schema, mixed_paths
    ).cast(disambiguate_field_names(schema))
    null_col = F.lit(None).cast("string")
    nested_cols = {
        name: F.col("objects")[name] if name in schema.names else null_col
        for name in _NESTED_COLUMN_PATHS
    }
    syncs_df = (
        _parse_records(landing.stream(STORE_SYNC_GLOB, table.checkpoint))
        .withColumn("read", evaluate_once(parse_with_probe(F.col("objects"), schema)))
        .withColumn("objects", evaluate_once(conformed_col))
        .withColumns(nested_cols)
        .select("input_file_name", "requestParams", "env", "requestTime", "details")
    )
    appended_parts = append_stream(table, syncs_df)
    table.create(syncs_df.schema)
    return appended_parts


def with_objects_as_json(table: Table) -> DataFrame:
    """Read the table, serializing nested columns as compact JSON with their original key names."""
    schema, _ = _load_sampled_schema(table)
    json_cols = {
        field.name: F.to_json(F.col(field.name).cast(field.dataType))
        for field in schema
    }
    return table.read().withColumns(json_cols)


def _get_sample_path(table: Table) -> str:
    return f"{table.folder}/_sample.json"


def _load_sampled_schema(table: Table) -> _SampledSchema:
    """Load the saved sample schema, or fall back to an externally created table's own schema."""
    if not table.lake.files.exists(_get_sample_path(table)):
        struct_fields = [
            field
            for field in table.read().schema
            if isinstance(field.dataType, StructType)
        ]
        return _SampledSchema(StructType(struct_fields), [])
    schema_json, mixed_paths = json.loads(
        table.lake.files.read_text(_get_sample_path(table))
    )
    return _SampledSchema(
        StructType.fromJson(schema_json), [tuple(path) for path in mixed_paths]
    )


def _infer_sampled_schema(landing: Landing, sample_day: date) -> _SampledSchema:
    lines_df = landing.lines(build_folder_pattern(STORE_SYNC_GLOB, sample_day)).filter(
        is_object(F.col("line"))
    )
    spark = lines_df.sparkSession
    sample_folder = f"{create_scratch_folder(spark)}/sample"
    _parse_records(lines_df).select("objects").write.text(sample_folder)
    sample_df = spark.read.text(sample_folder)
    if sample_df.isEmpty():
        raise ValueError(
            f"the store-sync feed has no records on its sample day, {sample_day}"
        )
    schema = (
        clone_session(spark, {"spark.sql.caseSensitive": True})
        .read.json(sample_folder)
        .schema
    )
    string_paths = list(string_field_paths(schema))
    if not string_paths:
        return _SampledSchema(schema, [])
    probe_df = sample_df.select(
        evaluate_once(parse_with_probe(F.col("value"), schema)["probe"]).alias("probe")
    )
    nested_flags = probe_df.agg(
        *[F.max(is_nested_at(F.col("probe"), schema, path)) for path in string_paths]
    ).first()
    return _SampledSchema(
        schema,
        [path for path, is_nested in zip(string_paths, nested_flags) if is_nested],
    )


def _parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse each line's scalar fields and combine its nested fields into a JSON ``objects`` column.

    Nested fields are extracted first because schema inference on the full record would lose
    ``details`` if even one record had a plain string as its ``responseText``.
    """

    def parse_line(nested_type: StructType | str) -> Column:
        response_schema = StructType().add(
            "responseText", StructType().add("details", nested_type)
        )
        scalar_schema = string_struct_type(["env", "requestTime"])
        schema = scalar_schema.add("requestParams", nested_type).add(
            "responseDetails", response_schema
        )
        return evaluate_once(parse_json_object(F.col("line"), schema))

    # Also parse as a struct: as text, a JSON-encoded string is indistinguishable from an object.
    json_members = [
        F.when(
            F.isnotnull(f"shape.{path}"), F.concat(F.lit(f'"{name}":'), f"text.{path}")
        )
        for name, path in _NESTED_COLUMN_PATHS.items()
    ]
    return (
        lines_df.withColumn("text", parse_line("string"))
        .withColumn("shape", parse_line(StructType()))
        .select(
            F.col("path").alias("input_file_name"),
            "text.env",
            "text.requestTime",
            F.format_string("{%s}", F.concat_ws(",", *json_members)).alias("objects"),
        )
    )
