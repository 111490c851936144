"""Additive schema evolution: existing columns keep their position and type; new ones are appended."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StructField, StructType

from coldlake.functions.text import column


class SchemaConflictError(ValueError):
    """Raised when incoming data is incompatible with the target table's schema."""


def merge_schemas(
    existing: StructType, incoming: StructType, prefix: str = ""
) -> StructType:
    """Merge schemas recursively, appending new fields. Names are case-insensitive, as in Spark.

    Raises ``SchemaConflictError`` on a type change, which ``unionByName`` would silently coerce.
    """
    incoming_fields = {field.name.lower(): field for field in incoming}
    fields = []
    for field in existing:
        match = incoming_fields.pop(field.name.lower(), field)
        data_type = _merge_types(field.dataType, match.dataType, prefix + field.name)
        fields.append(StructField(field.name, data_type, metadata=field.metadata))
    fields += [
        StructField(f.name, f.dataType, metadata=f.metadata)
        for f in incoming_fields.values()
    ]
    return StructType(fields)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame to a wider schema, filling missing columns and nested fields with null."""
    source_fields = {
        field.name.lower(): (column(field.name), field.dataType) for field in df.schema
    }
    return df.select(*_widen_fields(source_fields, schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(*_widen_fields({}, schema))


def is_same_type(left: DataType, right: DataType) -> bool:
    """Return whether two types are equal, ignoring nullability and comments."""
    return left.simpleString() == right.simpleString()


def _merge_types(existing: DataType, incoming: DataType, name: str) -> DataType:
    if isinstance(existing, StructType) and isinstance(incoming, StructType):
        return merge_schemas(existing, incoming, f"{name}.")
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(_merge_types(existing.elementType, incoming.elementType, name))
    if is_same_type(existing, incoming) or isinstance(incoming, NullType):
        return existing
    raise SchemaConflictError(
        f"column {name} is {existing.simpleString()} in the table and cannot become {incoming.simpleString()}"
    )


def _widen_fields(
    source_fields: dict[str, tuple[Column, DataType]], schema: StructType
) -> list[Column]:
    null_field = (F.lit(None), NullType())
    return [
        _widen(
            *source_fields.get(field.name.lower(), null_field), field.dataType
        ).alias(field.name, metadata=field.metadata)
        for field in schema
    ]


def _widen(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if is_same_type(source_type, target_type):
        return value
    if isinstance(source_type, StructType):
        source_fields = {
            field.name.lower(): (value[field.name], field.dataType)
            for field in source_type
        }
        return F.when(
            value.isNotNull(), F.struct(*_widen_fields(source_fields, target_type))
        )
    if isinstance(source_type, ArrayType):
        return F.transform(
            value,
            lambda item: _widen(item, source_type.elementType, target_type.elementType),
        )
    return value.cast(target_type)
