import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldlake.functions.json import (
    is_json,
    is_object,
    get_member,
    members,
    object_keys,
    parse_json_object,
)
from coldlake.operators.json_fields import profile_json_fields
from tests.support import (
    assert_rows,
    evaluate,
    create_df,
    parse_raw_members,
    parsed_object,
)

# Synthetic, deliberately invalid inputs: each resembles a JSON object but is not one.
INVALID_JSON_OBJECTS = [
    '{"a":1',
    '{"a":1}}',
    '{"a":1} x',
    '{"a":1}{"a":2}',
    '{"a":1},"b":2',
    '{"a":1},"coldlake_envelope":null}} junk',
    '{"a":1,}',
    "{'a':1}",
    "{a:1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":"tab\there"}',
    '\ufeff{"a":1}',
    '[{"a":1}]',
    '"{}"',
    "null",
    "7",
    "",
]

KEYS = st.sampled_from(["a", "A", "b c", 'q"', "é", ""])
SCALARS = (
    st.none() | st.booleans() | st.integers() | st.text('a"\\{}[],: \né🧊', max_size=6)
)
VALUES = st.recursive(
    SCALARS | st.floats(allow_nan=False, allow_infinity=False),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(KEYS, children, max_size=3),
    max_leaves=8,
)


@st.composite
def lines(draw):
    """Generate a JSON object string with varied whitespace and possibly one character removed."""
    separators = draw(st.sampled_from([(",", ":"), (", ", ": "), (" ,\t", " : ")]))
    record = draw(st.dictionaries(KEYS, VALUES, max_size=4))
    line = json.dumps(record, separators=separators, ensure_ascii=False)
    drop_index = draw(st.none() | st.integers(0, len(line) - 1))
    return line if drop_index is None else line[:drop_index] + line[drop_index + 1 :]


def test_is_object_accepts_only_well_formed_objects(spark):
    objects = ["{}", ' \t{"a": {"b": [1, null]}} ', '{"a":1,"a":2}', '{"broken":"x"}']
    assert all(evaluate(spark, is_object, objects))
    assert not any(evaluate(spark, is_object, [*INVALID_JSON_OBJECTS, None]))


def test_is_json_accepts_any_single_value(spark):
    assert all(
        evaluate(spark, is_json, ["7", '"x"', "null", "true", " [1, {}] ", "{}"])
    )
    assert not any(evaluate(spark, is_json, ["7 8", "[1,", "N/A", "", " ", None]))


def test_members_preserve_raw_text(spark):
    cases = {
        '{"a": [1.50, 2e3,  {"b" : "\\u00e9]"}]}': '[1.50, 2e3,  {"b" : "\\u00e9]"}]',
        '{"b":{"a":1},"a":1.10}': "1.10",
        '{"a":"say \\"hi\\"\\n"}': 'say "hi"\n',
        '{"a":"null"}': "null",
        '{"a":""}': "",
        '{"a":1,"a":2}': "2",
        '{"a":null}': None,
        '{"A":1}': None,
    } | dict.fromkeys(INVALID_JSON_OBJECTS)
    assert evaluate(spark, lambda text: get_member(members(text), "a"), cases) == list(
        cases.values()
    )


def test_members_preserve_raw_text_at_any_depth(spark):
    arrays = ["[ " * depth + '"],"' + "]" * depth for depth in (32, 33, 200, 5000)]
    texts = [
        f' {{"a\\"" : {array} , "b": [1.50], "c": "x:\\n", "d": null, "e":1.10}} '
        for array in arrays
    ]
    assert evaluate(spark, lambda text: members(text)["value"], texts) == [
        [array, "[1.50]", "x:\n", None, "1.10"] for array in arrays
    ]
    assert evaluate(spark, object_keys, texts) == [['a"', *"bcde"]] * len(arrays)
    assert evaluate(spark, members, [text[:-3] for text in texts]) == [None] * len(
        arrays
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(lines(), min_size=30, max_size=30))
def test_deeply_nested_member_does_not_affect_siblings(spark, texts):
    nested_texts = [f'{{"deep": {"[" * 40}{"]" * 40}, {text[1:]}' for text in texts]
    for text, result in zip(
        nested_texts, evaluate(spark, members, nested_texts), strict=True
    ):
        assert {
            pair["key"]: pair["value"] for pair in result or []
        } == parse_raw_members(text)


def test_parses_members_of_multi_megabyte_line(spark):
    options = json.dumps([{"order_id": i, "note": 'a "b" [c'} for i in range(60_000)])
    texts = [f'{{"a": {options}}}', json.dumps({"a": options})]
    assert evaluate(spark, lambda text: get_member(members(text), "a"), texts) == [
        options,
        options,
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(lines(), min_size=30, max_size=30))
def test_readers_match_python_json_parser(spark, texts):
    def apply_readers(text):
        return F.struct(is_object(text).alias("whole"), members(text).alias("members"))

    for text, result in zip(texts, evaluate(spark, apply_readers, texts), strict=True):
        assert result["whole"] == (parsed_object(text) is not None)
        assert {pair["key"]: pair["value"] for pair in result["members"] or []} == (
            parse_raw_members(text)
        )


def test_type_mismatch_nulls_only_affected_field(spark):
    schema = StructType.fromDDL(
        "n bigint, inner struct<n: bigint, s: string>, s string"
    )
    texts = [
        '{"n":"x","inner":{"n":[1],"s":"a"},"s":"b"}',
        '{"n":1,"inner":"x","s":"b"}',
        '{"n":1',
    ]
    assert evaluate(spark, lambda text: parse_json_object(text, schema), texts) == [
        {"n": None, "inner": {"n": None, "s": "a"}, "s": "b"},
        {"n": 1, "inner": None, "s": "b"},
        None,
    ]


def test_object_keys_deduplicates_and_includes_null_valued_keys(spark):
    texts = ['{"a":null,"A":{"b":1},"a":2}', "{}", '{"a":1} x']
    assert evaluate(spark, object_keys, texts) == [["a", "A"], [], None]


def test_field_profile_reports_paths_types_and_first_seen(spark):
    records_df = create_df(
        spark,
        "feed string, seen int, line string",
        ("f", 3, '{"n": 1, "mix": {"k1": true}, "list": [{"in": 1}], "gone": null}'),
        ("f", 2, '{"n": 2.5, "mix": "a 12 \\" b", "k2": 1e3}'),
        ("f", 5, '{"n": -30, "mix": {"k1": false}}'),
        ("f", 1, '{"n": "cut'),
        ("g", 4, '{"n": 10}'),
    )
    assert_rows(
        profile_json_fields(records_df, ["feed"], "line", "seen"),
        ("f", "n", "double", 3, 2),
        ("f", "mix", "string", 3, 2),
        ("f", "mix.k1", "boolean", 2, 3),
        ("f", "list", "array", 1, 3),
        ("f", "k2", "double", 1, 2),
        ("g", "n", "long", 1, 4),
    )
