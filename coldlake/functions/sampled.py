"""Parse JSON with a schema that Spark inferred from a sample.

Spark infers "string" for both string-only and mixed-type fields, and ``from_json`` would store an
object in either as JSON text. This module allows that only for the mixed-type fields whose paths
the caller provides. In other string fields, an object or array is a type mismatch and becomes null.

A field path (``Place``) is the sequence of keys leading to a value, with None for an array element.
"""

from collections.abc import Collection, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from coldlake.functions.json import parse_json_object

type Place = tuple[str | None, ...]


def parse_with_probe(text: Column, schema: StructType) -> Column:
    """Parse an object twice: as ``value`` with the schema, and ``probe`` with strings as variants.

    Fields are named by position, since Spark cannot resolve keys that differ only in case.
    """
    probe_schema = _strings_to_variants(schema)
    return F.struct(
        parse_json_object(text, schema)
        .cast(_with_positional_names(schema))
        .alias("value"),
        parse_json_object(text, probe_schema)
        .cast(_with_positional_names(probe_schema))
        .alias("probe"),
    )


def string_field_paths(data_type: DataType, path: Place = ()) -> Iterator[Place]:
    """Yield the path of every string field in a schema."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from string_field_paths(field.dataType, (*path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from string_field_paths(data_type.elementType, (*path, None))
    elif isinstance(data_type, StringType):
        yield path


def is_nested_at(probe: Column, data_type: DataType, path: Place = ()) -> Column:
    """Check whether ``probe`` holds an object or array at a path from ``string_field_paths``."""
    if not path:
        return F.schema_of_variant(probe).rlike(r"\A(?:OBJECT|ARRAY)")
    key, subpath = path[0], path[1:]
    if key is None:
        return F.exists(
            probe, lambda item: is_nested_at(item, data_type.elementType, subpath)
        )
    return is_nested_at(
        probe[str(data_type.names.index(key))], data_type[key].dataType, subpath
    )


def conform_to_schema(
    value: Column,
    probe: Column,
    data_type: DataType,
    mixed_paths: Collection[Place],
    path: Place = (),
) -> Column:
    """Null out objects and arrays in the string fields of ``value``, except at ``mixed_paths``."""
    if set(string_field_paths(data_type, path)) <= set(mixed_paths):
        return value
    if isinstance(data_type, StructType):
        fields = [
            conform_to_schema(
                value[str(i)],
                probe[str(i)],
                field.dataType,
                mixed_paths,
                (*path, field.name),
            )
            for i, field in enumerate(data_type)
        ]
        return F.when(
            value.isNotNull(), F.struct(*fields).cast(_with_positional_names(data_type))
        )
    if isinstance(data_type, ArrayType):
        item_args = data_type.elementType, mixed_paths, (*path, None)
        return F.zip_with(
            value,
            probe,
            lambda item, item_probe: conform_to_schema(item, item_probe, *item_args),
        )
    return F.when(~is_nested_at(probe, data_type), value)


def disambiguate_field_names(data_type: DataType) -> DataType:
    """Append underscores to field names that are empty or case-insensitive duplicates."""
    if isinstance(data_type, ArrayType):
        return ArrayType(disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    fields, used_names = [], {""}
    for field in data_type:
        name = field.name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        fields.append(StructField(name, disambiguate_field_names(field.dataType)))
    return StructType(fields)


def _with_positional_names(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(str(i), _with_positional_names(f.dataType))
                for i, f in enumerate(data_type)
            ]
        )
    return (
        ArrayType(_with_positional_names(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else data_type
    )


def _strings_to_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _strings_to_variants(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_to_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type
