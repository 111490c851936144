import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from coldlake.llm.odd_sketch import Sketcher
from coldlake.llm.rare_shingles import regroup_by_rare_shingles
from tests.llm import brute_force
from tests.llm.corpus import replace_random_words, words
from tests.support import create_df, rows_of


def collect_groups(spark, rows, sketcher, chunk_weight=10):
    """Regroup (id, text) rows that start in a single group and return each ID's new groups."""
    texts_df = create_df(
        spark,
        "id long, text binary",
        *((doc_id, text.encode()) for doc_id, text in rows),
    )
    members_df = texts_df.selectExpr("0L AS group", "id", "1 AS weight")
    groups_by_id = defaultdict(set)
    for group, doc_id, _ in rows_of(
        regroup_by_rare_shingles(members_df, chunk_weight, texts_df, sketcher)
    ):
        groups_by_id[doc_id].add(group)
    return groups_by_id


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}-{i}" for i in range(count))


def test_pairs_meeting_similarity_threshold_share_a_group(spark):
    rng, passage = random.Random(1), words(100, 1)
    texts = [
        replace_random_words(
            passage + words(rng.randrange(60), seed % 40), rng.randrange(3), seed
        )
        for seed in range(200)
    ]
    shingle_sets = [brute_force.shingles(text, 3) for text in texts]
    similar_pairs = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if 100 * len(shingle_sets[i] & shingle_sets[j])
        >= 85 * len(shingle_sets[i] | shingle_sets[j])
    ]
    groups_by_id = collect_groups(spark, enumerate(texts), Sketcher(3, 85))
    shared_groups = [groups_by_id[i] & groups_by_id[j] for i, j in similar_pairs]
    assert all(shared_groups)
    assert {0} in shared_groups and any(0 not in groups for groups in shared_groups)


@pytest.mark.parametrize("own_words", [9, 60], ids=["near misses", "a shared footer"])
def test_groups_only_near_duplicates_when_documents_share_a_passage(spark, own_words):
    texts = [
        f"{make_numbered_words('passage', 91)} {make_numbered_words(doc_id, own_words)}"
        for doc_id in range(100)
    ]
    groups_by_id = collect_groups(
        spark, enumerate([*texts, f"{texts[7]} end"]), Sketcher(1, 85)
    )
    assert groups_by_id.keys() == {7, 100}
    assert groups_by_id[7] == groups_by_id[100] and len(groups_by_id[7]) == 1


def test_groups_pairs_at_exact_threshold_with_duplicate_rows_and_ids(spark):
    passage = make_numbered_words("passage", 85)
    rows = [
        (doc_id, f"{passage} {make_numbered_words(doc_id, 16)}") for doc_id in range(20)
    ]
    rows += [(20, passage), (21, f"{passage} {make_numbered_words(21, 15)}")]
    rows += [
        (22, make_numbered_words("rare", 85)),
        *[(23, make_numbered_words("rare", 100))] * 2,
        (23, "b"),
        (23, ""),
    ]
    rows += [
        (24, make_numbered_words("scarce", 85)),
        (25, make_numbered_words("scarce", 100)),
    ]
    groups_by_id = collect_groups(spark, rows, Sketcher(1, 85))
    assert groups_by_id.keys() == set(range(20, 26))
    assert all(
        groups_by_id[doc_id] & groups_by_id[doc_id + 1] for doc_id in (20, 22, 24)
    )
    assert (
        max(
            Counter(
                group for groups in groups_by_id.values() for group in groups
            ).values()
        )
        == 2
    )
