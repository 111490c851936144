import random
from hashlib import blake2b

import pytest
from pyspark.sql import functions as F

from coldlake.llm.cuckoo import CuckooFilter
from coldlake.llm.line_dedup import LineIndex, dedup_lines
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df
from tests.support import assert_rows, create_df

RESULT_COLUMNS = ("n_lines", "n_dropped", "kept_text")


def random_keys(num_keys, seed):
    rng = random.Random(seed)
    return [rng.randbytes(16) for _ in range(num_keys)]


def generate_texts_with_shared_lines(num_texts, seed):
    rng = random.Random(seed)
    return [
        "\n".join(f"line {rng.randrange(150)}" for _ in range(8))
        for _ in range(num_texts)
    ]


def test_cuckoo_filter_contains_inserted_keys_with_low_false_positive_rate():
    cuckoo_filter = CuckooFilter(1024)
    keys = random_keys(3500, 1)
    cuckoo_filter.insert(keys)
    restored_filter = CuckooFilter(1024, cuckoo_filter.to_bytes())
    assert restored_filter.contains(keys).all()
    assert restored_filter.contains(random_keys(100_000, 2)).mean() < 0.0005


@pytest.mark.parametrize("buckets", [4, 256], ids=["overfull", "roomy"])
def test_cuckoo_filter_deletes_only_requested_keys(buckets):
    cuckoo_filter = CuckooFilter(buckets)
    keys = random_keys(100, 3)
    cuckoo_filter.insert(keys)
    cuckoo_filter = CuckooFilter(buckets, cuckoo_filter.to_bytes())
    cuckoo_filter.delete(keys[:60])
    assert cuckoo_filter.contains(keys).tolist() == [False] * 60 + [True] * 40
    cuckoo_filter.delete(keys[60:])
    assert cuckoo_filter.to_bytes() == CuckooFilter(buckets).to_bytes()


def test_removes_all_occurrences_of_lines_reaching_min_docs(spark):
    texts = [
        "Menu\na",
        " MENU\t\nb\nmenu",
        "c\n\nmenu\r",
        "x\nx\nx\n",
        "É\nx",
        "é",
        "é\n",
    ]
    assert collect_by_id(
        dedup_lines(create_documents_df(spark, texts), min_docs=3), *RESULT_COLUMNS
    ) == {
        0: (2, 1, "a"),
        1: (3, 2, "b"),
        2: (3, 1, "c\n"),
        3: (4, 0, "x\nx\nx\n"),
        4: (2, 0, "É\nx"),
        5: (1, 0, "é"),
        6: (2, 0, "é\n"),
    }


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 10**6], ids=["keys travel", "filters travel"]
)
def test_index_with_many_small_shards_matches_brute_force(
    large_cluster, broadcast_bytes
):
    texts = generate_texts_with_shared_lines(60, 4) + EDGE_CASE_TEXTS * 3
    docs_df = create_documents_df(large_cluster, texts)
    index = LineIndex.empty(large_cluster, min_docs=3, buckets=2).insert(docs_df)
    assert index.shards > 8
    expected = brute_force.deduplicate_lines(dict(enumerate(texts)), 3)
    assert (
        collect_by_id(index.dedup(docs_df, broadcast_bytes), *RESULT_COLUMNS)
        == expected
    )


def test_deleting_documents_restores_lines_below_min_docs(spark, tmp_path):
    texts = dict(enumerate(generate_texts_with_shared_lines(60, 5)))
    docs_df = create_documents_df(spark, texts.values())
    first_batch_df = docs_df.filter("doc_id < 30")
    second_batch_df = docs_df.filter("doc_id >= 30")
    LineIndex.empty(spark, min_docs=3).insert(first_batch_df).insert(
        second_batch_df
    ).save(str(tmp_path / "index"))
    full_index = LineIndex.load(spark, str(tmp_path / "index"))
    assert collect_by_id(
        full_index.dedup(docs_df), *RESULT_COLUMNS
    ) == brute_force.deduplicate_lines(texts, 3)

    pruned_index = full_index.delete(second_batch_df.select("doc_id"))
    expected = brute_force.deduplicate_lines(
        {doc_id: texts[doc_id] for doc_id in range(30)}, 3
    )
    assert (
        collect_by_id(pruned_index.dedup(first_batch_df), *RESULT_COLUMNS)
        == expected
        != collect_by_id(full_index.dedup(first_batch_df), *RESULT_COLUMNS)
    )

    empty_index = pruned_index.delete(docs_df)
    assert empty_index.counts.isEmpty() and empty_index.references.isEmpty()
    assert {any(row["filter"]) for row in empty_index.filters.collect()} == {False}


def test_reinserting_doc_id_replaces_its_lines(spark):
    docs_df = create_documents_df(spark, ["a\nb", "a\nc"])
    index = LineIndex.empty(spark, min_docs=2).insert(docs_df).insert(docs_df)
    assert collect_by_id(index.dedup(docs_df), "kept_text") == {0: "b", 1: "c"}
    assert collect_by_id(
        index.insert(create_documents_df(spark, ["c"])).dedup(docs_df), "kept_text"
    ) == {0: "a\nb", 1: "a"}


def test_exact_counts_prevent_dropping_filter_false_positives(spark):
    def get_filter_signature(line):
        key = blake2b(line.encode(), digest_size=16).digest()
        return key[3] % 4, key[8:10]

    colliding_line = next(
        line
        for line in map(str, range(10**7))
        if get_filter_signature(line) == get_filter_signature("menu")
    )
    docs_df = create_documents_df(spark, ["menu", "menu", colliding_line])
    index = LineIndex.empty(spark, min_docs=2, buckets=1).insert(docs_df)
    cuckoo_filter = CuckooFilter(1, bytes(index.filters.first()["filter"]))
    assert cuckoo_filter.contains(
        [blake2b(colliding_line.encode(), digest_size=16).digest()]
    ).all()
    assert collect_by_id(index.dedup(docs_df), "kept_text") == {
        0: "",
        1: "",
        2: colliding_line,
    }


def test_document_frequency_counts_duplicate_rows_once_and_ignores_null_ids(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (2, "a"), (None, "a\nb")]
    result_df = dedup_lines(
        create_df(spark, "doc_id long, text string", *rows), min_docs=2
    )
    assert_rows(
        result_df.select("doc_id", "kept_text"),
        (1, "b"),
        (1, "b"),
        (2, ""),
        (None, "b"),
    )


def test_removes_line_shared_by_all_documents_in_large_corpus(large_cluster):
    docs_df = large_cluster.range(30_000).selectExpr(
        "id AS doc_id", "concat('menu\n', id) AS text"
    )
    result_df = (
        LineIndex.empty(large_cluster).insert(docs_df).dedup(docs_df, broadcast_bytes=0)
    )
    assert (
        result_df.filter(F.col("kept_text") == F.col("doc_id").cast("string")).count()
        == 30_000
    )
