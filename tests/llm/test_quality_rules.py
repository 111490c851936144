from coldlake.llm.quality_rules import apply_quality_rules
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_sentence,
    words,
)
from tests.support import get_physical_plan

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

EXPECTED_FAILURES = {
    "A plain sentence.": None,
    'She said "stop!"  ': None,
    "A long sentence that is finished, then a stray. word": None,
    "这是一个句子。": None,
    "Really?!": None,
    "If a > b holds for every pair in the list, and b > c as well, then the list is sorted.": None,
    "   ": None,
    "A heading without an end": "punctuation",
    "Ends early. And then it goes on and on without any further stop": "punctuation",
    "see example.com for version 1.5": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "this%%% is$$$ noise.": "punctuation",
    "Home | About us | Contact.": "navigation",
    "Shop » Boxes » Dry ice.": "navigation",
    "Read more...": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2022 Example. ALL RIGHTS RESERVED.": "boilerplate",
    f"{generate_sentence(60, 1)} Their privacy policy was the subject.": None,
}


def test_reports_first_failed_rule_per_line(spark):
    (row,) = apply_quality_rules(
        create_documents_df(spark, ["\n".join(EXPECTED_FAILURES)])
    ).collect()
    assert (
        dict(zip(EXPECTED_FAILURES, row.line_faults, strict=True)) == EXPECTED_FAILURES
    )
    assert row.clean_text == "\n".join(
        line for line, failed_rule in EXPECTED_FAILURES.items() if not failed_rule
    )
    assert row.lost_chars == len(row.text) - len(row.clean_text)


def test_rejects_document_when_more_than_half_its_text_is_removed(spark):
    valid_line = generate_sentence(20, 2)
    texts = [
        valid_line,
        f"{valid_line}\n{'x' * (len(valid_line) - 1)}",
        f"{valid_line}\n{'x' * len(valid_line)}",
    ]
    actual = collect_by_id(
        apply_quality_rules(create_documents_df(spark, texts)), "kept", "clean_text"
    )
    assert actual == {
        0: (True, valid_line),
        1: (True, valid_line),
        2: (False, valid_line),
    }


def test_base_rule_boundary_values(spark):
    ngram = " ".join(words(5, 3))
    texts = [
        generate_sentence(9, 4),
        generate_sentence(10, 4),
        *(
            f"{ngram} {ngram} {generate_sentence(num_words, 5)}"
            for num_words in (40, 39)
        ),
    ]
    actual = collect_by_id(
        apply_quality_rules(create_documents_df(spark, texts)), "base_failed", "kept"
    )
    assert actual == {
        0: (True, False),
        1: (False, True),
        2: (False, True),
        3: (True, False),
    }


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "a b c d e X a b c d e",
        "x\nx\n x\n\n\n \n \nx",
        "#<&>é|",
    ]
    expected = {
        doc_id: brute_force.compute_quality_metrics(text)
        for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_id(
            apply_quality_rules(create_documents_df(spark, texts)), *METRIC_COLUMNS
        )
        == expected
    )


def test_custom_rules_override_defaults(spark):
    docs_df = create_documents_df(spark, ["no stop\nsecret."])
    custom_rules = {"secret": lambda line: line.contains("secret")}
    assert collect_by_id(apply_quality_rules(docs_df, custom_rules), "clean_text") == {
        0: "no stop"
    }
    assert collect_by_id(apply_quality_rules(docs_df, {}), "clean_text") == {
        0: "no stop\nsecret."
    }


def test_filtering_avoids_shuffle_and_evaluates_rules_once(spark):
    plan = get_physical_plan(
        apply_quality_rules(create_documents_df(spark, ["a"])).filter("kept")
    )
    assert "Exchange" not in plan
    assert plan.count("lorem ipsum") == 1
