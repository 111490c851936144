from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldlake.llm import near_dedup
from coldlake.llm.linking import link_within_groups
from coldlake.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from coldlake.llm.odd_sketch import (
    Sketcher,
    to_bitmaps,
    hamming_distances,
    estimate_similarity,
)
from coldlake.runtime import clone_session
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    replace_random_words,
    generate_sentence,
    words,
)
from tests.support import assert_rows, create_df

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def sketch_distance(sketcher, left_text, right_text):
    bitmaps = to_bitmaps(
        [sketcher.sign(text.encode())[3] for text in (left_text, right_text)]
    )
    return hamming_distances(bitmaps[0], bitmaps[1:])[0]


@pytest.mark.parametrize(("changes", "error"), [(1, 0.012), (10, 0.03)])
def test_odd_sketches_estimate_high_jaccard_similarity_within_tolerance(changes, error):
    errors = []
    for seed in range(200):
        text_pair = " ".join(words(400, seed)), replace_random_words(
            words(400, seed), changes, seed
        )
        left_shingles, right_shingles = (
            brute_force.shingles(text, 5) for text in text_pair
        )
        estimate = estimate_similarity(sketch_distance(Sketcher(), *text_pair))
        errors.append(
            estimate
            - len(left_shingles & right_shingles) / len(left_shingles | right_shingles)
        )
    assert abs(np.mean(errors)) < error / 4
    assert np.std(errors) < error


def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter():
    sketcher = Sketcher(shingle_words=1, min_percent=85)
    for seed in range(2000):
        tokens = [f"{seed}-{i}" for i in range(100)]
        text_pair = " ".join(tokens), " ".join(tokens[:85])
        left_bands, right_bands = (
            sketcher.sign(text.encode())[2] for text in text_pair
        )
        assert (left_bands == right_bands).any()
        assert sketch_distance(sketcher, *text_pair) <= sketcher.max_distance


def test_uses_exact_jaccard_at_threshold_and_clusters_transitively(spark):
    def join_range(start, stop):
        return " ".join(map(str, range(start, stop)))

    texts = [
        join_range(0, 100),
        join_range(0, 85),
        join_range(0, 73),
        join_range(200, 300),
        join_range(200, 284),
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), Sketcher(shingle_words=1, min_percent=85)
    )
    assert collect_by_id(result_df, "component_id") == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4}


@pytest.mark.parametrize("chunk_docs", [2000, 8], ids=["whole groups", "split groups"])
def test_clusters_near_threshold_match_brute_force(spark, chunk_docs):
    texts = [
        replace_random_words(words(150, seed % 3), seed % 7, seed)
        for seed in range(150)
    ]
    texts += [f"{text} end" for text in texts[::5]] + [
        text.upper() for text in texts[:5]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A  B",
        "a b a",
        generate_sentence(150, 9),
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), Sketcher(3, 85), chunk_docs
    )
    expected = brute_force.near_duplicates(dict(enumerate(texts)), 3, 85)
    assert collect_by_id(result_df, *RESULT_COLUMNS) == expected
    assert 20 < sum(is_kept for *_, is_kept in expected.values()) < 150


def test_large_near_duplicate_group_is_compared_in_bounded_chunks(large_cluster):
    def build_matcher(values):
        if len(values) > 1000:
            raise MemoryError
        return lambda query_index, candidate_indices: candidate_indices

    members_df = large_cluster.range(12_000).selectExpr(
        "1L AS group", "id", "1 AS weight"
    )
    components_df = link_within_groups(
        members_df, members_df.selectExpr("id", "id AS value"), build_matcher, 500
    )
    assert_rows(components_df.groupBy("component").count(), (0, 11_999))


def test_regroups_only_groups_with_many_unmatched_members(spark):
    def build_matcher(labels):
        return lambda query_index, candidate_indices: candidate_indices[
            np.array(labels)[candidate_indices] == labels[query_index]
        ]

    def regroup_into_pairs(group_members_df, _):
        assert_rows(group_members_df.groupBy("group").count(), (1, 100))
        return group_members_df.withColumn("group", F.expr("id div 2"))

    members_df = spark.range(200).selectExpr("id div 100 AS group", "id", "1 AS weight")
    labels_df = members_df.selectExpr("id", "if(id < 96, 0, id div 2) AS kind")
    components_df = link_within_groups(
        members_df, labels_df, build_matcher, 20, regroup_into_pairs
    )
    assert_rows(
        components_df,
        *((n, 0) for n in range(1, 96)),
        *((n + 1, n) for n in range(96, 200, 2)),
    )


def test_documents_with_shared_passage_are_regrouped_and_match_brute_force(
    spark, monkeypatch
):
    regroup_spy = Mock(wraps=near_dedup.regroup_by_rare_shingles)
    monkeypatch.setattr(near_dedup, "regroup_by_rare_shingles", regroup_spy)
    texts = [
        " ".join(words(100, -1) + words(5 + seed % 50, seed % 390))
        for seed in range(400)
    ]
    texts += [f"{text} end" for text in texts[::9]]
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), Sketcher(3, 85), chunk_docs=4
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == brute_force.near_duplicates(
        dict(enumerate(texts)), 3, 85
    )
    assert regroup_spy.call_count == 2


def test_clusters_match_brute_force_with_auto_broadcast_disabled(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    texts = [
        replace_random_words(words(150, seed % 2), seed % 5, seed) for seed in range(30)
    ]
    expected = brute_force.near_duplicates(dict(enumerate(texts)), 5, 80)
    assert (
        collect_by_id(
            find_near_duplicates(create_documents_df(session, texts)), *RESULT_COLUMNS
        )
        == expected
    )


def test_handles_duplicate_and_null_ids(spark):
    text_a = generate_sentence(50, 1)
    text_b = generate_sentence(50, 2)
    rows = [
        (1, text_a),
        (2, text_b),
        (3, text_a),
        (3, text_a),
        (3, text_b),
        (3, None),
        (None, text_a),
    ]
    docs_df = create_df(spark, "doc_id long, text string", *rows)
    result_df = find_near_duplicates(docs_df).select("doc_id", "component_id", "kept")
    assert_rows(
        result_df, (1, 1, True), (2, 1, False), *[(3, 1, False)] * 4, (None, None, True)
    )
    assert_rows(drop_near_duplicates(docs_df), (1, text_a), (None, text_a))


def test_deduplicates_identical_rows(spark):
    text_a = generate_sentence(50, 1)
    text_b = generate_sentence(50, 2)
    docs_df = create_df(
        spark,
        "doc_id long, text string",
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (2, text_a),
    )
    assert_rows(drop_near_duplicates(docs_df), (1, text_a), (1, text_b))


def test_rejects_threshold_too_low_for_lsh_banding():
    with pytest.raises(ValueError):
        Sketcher(min_percent=1)
