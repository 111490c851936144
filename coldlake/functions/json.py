"""Strict JSON parsers built on ``from_json``.

On its own ``from_json`` ignores text after the first value, accepts single quotes and NaN, and may
return partial results for malformed input. These parsers return null in all those cases, so
ingestion and data quality checks agree on what is well-formed.
"""

from collections.abc import Callable, Iterable
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

STRING_MAP_TYPE = MapType(StringType(), StringType())

_STRING_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
# Randomized per process so that input cannot inject the key and close the envelope early.
_ENVELOPE_KEY = f"envelope_{token_hex(8)}"
_NO_LIMIT_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    **_NO_LIMIT_OPTIONS,
}

# Maximum nesting depth for regex extraction. Deeper values use a slower, equivalent fallback.
_PATTERN_DEPTH = 32


def string_struct_type(keys: Iterable[str]) -> StructType:
    """Build a struct type with one string field per key."""
    return StructType([StructField(key, StringType()) for key in keys])


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether the text starts with the given bracket, ignoring leading JSON whitespace."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith(bracket)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON value."""
    return _parse(text, StringType(), lambda _: F.lit(True)).isNotNull()


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object."""
    return _parse(text, StructType()).isNotNull()


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct. A type mismatch nulls only the affected field."""
    return F.when(is_object(text), F.from_json(text, schema, _NO_LIMIT_OPTIONS))


def object_keys(text: Column) -> Column:
    """Return the distinct top-level keys of a JSON object."""
    keys = F.coalesce(F.json_object_keys(text), _members_by_bracket_depth(text)["key"])
    return F.when(is_object(text), F.array_distinct(keys))


def parse_json_object_array(text: Column, element_type: StructType | MapType) -> Column:
    """Parse a JSON array of objects and nulls.

    A single object is wrapped in an array. Any other input returns null.
    """
    singleton_array = F.when(
        starts_with_bracket(text, "{"), _parse(text, element_type, F.array)
    )
    return singleton_array.otherwise(_parse(text, ArrayType(element_type)))


def members(text: Column) -> Column:
    """Return a JSON object's (key, value) pairs, with strings unquoted and other values verbatim.

    ``from_json`` re-serializes values (``[1.50, 2]`` becomes ``[1.5,2]``), but the bronze layer
    must preserve the original, so non-string values are extracted from the raw text.
    """

    def restore_raw_value(entry: Column, raw_value: Column) -> Column:
        value = F.when(~raw_value.isin("", "null"), raw_value).otherwise(entry["value"])
        return F.struct(entry["key"].alias("key"), value.alias("value"))

    def try_regex_extract(parsed: Column) -> Column:
        entries = F.map_entries(parsed)
        return _bind_once(
            F.regexp_extract_all(text, F.lit(_member_pattern()), 1),
            lambda raw: F.when(
                F.size(raw) == F.size(parsed),
                F.zip_with(entries, raw, restore_raw_value),
            ),
        )

    regex_members = _parse(text, STRING_MAP_TYPE, try_regex_extract)
    return F.coalesce(
        regex_members, F.when(is_object(text), _members_by_bracket_depth(text))
    )


def get_member(pairs: Column, key: Column | str) -> Column:
    """Look up an exact key in the output of ``members``. Duplicate keys return the last value."""
    return F.try_element_at(
        F.filter(pairs, lambda pair: pair["key"] == key), F.lit(-1)
    )["value"]


def json_shape(text: Column) -> Column:
    """Mask well-formed JSON by emptying string values and replacing digit sequences with 0."""
    masked = F.regexp_replace(
        text, rf'({_STRING_PATTERN}\s*:)|(?=(")){_STRING_PATTERN}', "$1$2$2"
    )
    return F.regexp_replace(masked, rf'\G((?:{_STRING_PATTERN}|[^"\d]+)*+)\d+', r"$1\0")


def _parse(
    text: Column,
    data_type: DataType,
    transform: Callable[[Column], Column] = lambda value: value,
) -> Column:
    """Parse exactly one JSON value of the given type and apply ``transform``, or return null.

    The text is wrapped in an envelope object whose closing member is reached only if the value
    consumes the entire input.
    """
    prefix = f'{{"{_ENVELOPE_KEY}":{{"value":'
    suffix = f',"{_ENVELOPE_KEY}":null}}}}'
    wrapped = F.concat(F.lit(prefix), text, F.lit(suffix))
    schema = (
        StructType()
        .add(_ENVELOPE_KEY, MapType(StringType(), data_type))
        .add("broken", "string")
    )

    def unwrap(parsed: Column) -> Column:
        content = parsed[_ENVELOPE_KEY]
        has_expected_keys = F.map_keys(content) == F.array(
            F.lit("value"), F.lit(_ENVELOPE_KEY)
        )
        return F.when(
            parsed["broken"].isNull() & has_expected_keys, transform(content["value"])
        )

    return _bind_once(F.from_json(wrapped, schema, _STRICT_OPTIONS), unwrap)


def _bind_once(value: Column, transform: Callable[[Column], Column]) -> Column:
    """Apply ``transform`` to a value, evaluating the value once however often it is referenced."""
    return F.transform(F.array(value), transform)[0]


def _members_by_bracket_depth(text: Column) -> Column:
    """Extract the ``members`` of an arbitrarily nested, well-formed object by tracking depth."""

    def scan_token(state: Column, token: Column) -> Column:
        delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        depth = state["depth"] + delta
        position = state["place"] + 1
        is_boundary = (F.greatest(state["depth"], depth) == 1) & token.isin(
            "{", ":", ",", "}"
        )
        boundaries = F.when(
            is_boundary, F.array_append(state["cuts"], position)
        ).otherwise(state["cuts"])
        return F.struct(
            depth.alias("depth"), position.alias("place"), boundaries.alias("cuts")
        )

    def split_top_level(tokens: Column) -> Column:
        def join_tokens_between(start: Column, end: Column) -> Column:
            joined = F.array_join(F.slice(tokens, start + 1, end - start - 1), "")
            return F.btrim(joined, F.lit(" \t\r\n"))

        def extract_segments(state: Column) -> Column:
            boundaries = state["cuts"]
            return F.zip_with(
                boundaries,
                F.slice(boundaries, 2, F.size(boundaries)),
                join_tokens_between,
            )

        initial_state = F.expr(
            "struct(0 AS depth, 0 AS place, CAST(array() AS array<int>) AS cuts)"
        )
        return F.array_compact(
            F.aggregate(tokens, initial_state, scan_token, extract_segments)
        )

    def decode_segment(segment: Column) -> Column:
        parsed = F.from_json(
            F.concat(F.lit("["), segment, F.lit("]")),
            "array<string>",
            _NO_LIMIT_OPTIONS,
        )
        return F.when(segment.startswith('"'), F.get(parsed, 0)).when(
            segment != "null", segment
        )

    def build_pairs(segments: Column) -> Column:
        def build_pair(value: Column, index: Column) -> Column:
            key = F.get(segments, index - 1)
            return F.when(
                index % 2 == 1, F.struct(key.alias("key"), value.alias("value"))
            )

        return F.array_compact(F.transform(segments, build_pair))

    tokens = F.regexp_extract_all(
        text, F.lit(rf'{_STRING_PATTERN}|[\[\]{{}}:,]|[^"\[\]{{}}:,]+'), 0
    )
    return _bind_once(
        F.transform(_bind_once(tokens, split_top_level), decode_segment), build_pairs
    )


def _member_pattern() -> str:
    """Build a regex matching each member of a well-formed object, capturing non-string values."""
    nested, plain = "(?!)", r'[^"\[\]{}]*'
    for _ in range(_PATTERN_DEPTH):
        nested = rf"[\[{{]{plain}(?:(?:{_STRING_PATTERN}|{nested}){plain})*+[\]}}]"
    return rf"\G\s*[{{,]\s*{_STRING_PATTERN}\s*:\s*(?:{_STRING_PATTERN}|({nested}|[\w.+-]+))"
