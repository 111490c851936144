import pytest

from coldlake.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_sentence,
    words,
)
from tests.support import assert_rows, create_df


def create_benchmark_df(spark, *items):
    return create_df(spark, "item_id long, text string", *items)


@pytest.mark.parametrize(
    "broadcast_bytes", [10**8, 4000], ids=["one part", "several parts"]
)
def test_contamination_matches_brute_force(spark, broadcast_bytes):
    question_words = words(25, 1)
    benchmark_items = [
        (2, " ".join(question_words)),
        (10, " ".join(question_words[5:20])),
        (3, "ÉCOLE"),
        (4, "Short one"),
    ]
    benchmark_items += [(5, None), (6, "?!"), (4, "Short one"), (7, "ha ha")]
    texts = [
        f"{generate_sentence(30, 2)} {'_,'.join(question_words).replace('k', 'K')} {generate_sentence(5, 3)}",
        " ".join(question_words[:10]),
        " ".join(question_words[:9]),
        " ".join([*question_words[:12], "break", *question_words[12:]]),
        "a SHORT\n\none, short ones, ha ha ha",
        *EDGE_CASE_TEXTS,
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, *benchmark_items),
        10,
        broadcast_bytes,
    )
    expected = brute_force.measure_contamination(
        dict(enumerate(texts)), benchmark_items
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids") == expected
    assert expected[0] == (60, 25, ["10", "2"]) and expected[2] == (9, 0, [])


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    texts = [
        "  Keep, this: Red FOX!\nAnd (that) red fox red fox",
        "red fox",
        "¡clean!",
        None,
    ]
    docs_df = create_documents_df(spark, texts)
    benchmark_df = create_benchmark_df(spark, (1, "red fox"))
    assert collect_by_id(find_contamination(docs_df, benchmark_df), "hit_spans")[0] == [
        (2, 3),
        (6, 9),
    ]
    assert collect_by_id(
        remove_contaminated_spans(docs_df, benchmark_df), "clean_parts"
    ) == {
        0: ["  Keep, this: ", "And (that) "],
        1: [],
        2: ["¡clean!"],
        3: [],
    }


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    rows = [
        (1, "red fox"),
        (1, "clean"),
        (1, "clean"),
        (None, "red fox"),
        (None, "clean"),
    ]
    docs_df = create_df(spark, "doc_id long, text string", *rows)
    benchmark_df = create_benchmark_df(spark, (None, "red fox"))
    assert_rows(
        drop_contaminated(docs_df, benchmark_df),
        (1, "clean"),
        (1, "clean"),
        (None, "clean"),
    )


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        create_documents_df(spark, ["some text"]), create_benchmark_df(spark)
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids", "contaminated") == {
        0: (2, 0, [], False)
    }


def test_overlapping_matches_in_long_text_merge_into_one_span(spark):
    docs_df = create_documents_df(spark, ["ha " * 100_000 + "end"])
    benchmark_df = create_benchmark_df(spark, (1, "ha " * 12))
    assert collect_by_id(
        find_contamination(docs_df, benchmark_df), "n_hit", "hit_spans"
    ) == {0: (100_000, [(0, 99_999)])}
