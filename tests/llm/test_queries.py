"""Test the queries on full exports against brute-force and plain SQL references."""

import inspect
import os
import re
from base64 import b32encode
from hashlib import sha1
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coldlake import runtime
from coldlake.llm import queries
from coldlake.plain_sql import sql_for
from tests.llm import brute_force
from tests.llm.brute_force import digest
from tests.llm.corpus import collect_by_id
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_exported_rows,
    get_physical_plan,
)

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture
def texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_exported_rows(data_dir, "documents")
    }


def test_deduplicated_lines(spark, data_dir, texts):
    expected = brute_force.deduplicate_lines(texts, 10).items()
    assert_rows(
        queries.deduplicated_lines(spark, data_dir),
        *(
            (doc_id, lines, dropped, digest(text))
            for doc_id, (lines, dropped, text) in expected
        ),
    )


def test_quality_verdicts(spark, data_dir, texts):
    result_df = queries.quality_verdicts(spark, data_dir)
    expected = {
        doc_id: brute_force.compute_quality_metrics(text)
        for doc_id, text in texts.items()
    }
    assert collect_by_id(result_df, *result_df.columns[1:7]) == expected
    verdicts = collect_by_id(result_df.where("n_words >= 10"), "kept")
    labels = [
        row
        for row in read_exported_rows(data_dir, "labels")
        if row["doc_id"] in verdicts
    ]
    for quality, min_recall in ((1, 0.97), (0, 0.9)):
        correct = [
            verdicts[row["doc_id"]] == quality
            for row in labels
            if row["quality"] == quality
        ]
        assert sum(correct) >= min_recall * len(correct)


def test_token_round_trip(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(decoded))
        )
    assert_rows(queries.token_round_trip(spark, data_dir), *expected)


def test_url_verdicts(spark, data_dir):
    expected = []
    for page in read_exported_rows(data_dir, "pages"):
        *parts, verdict = brute_force.match_url_rule(page["url"], queries.URL_RULES)
        expected.append((page["page_id"], *parts, verdict or "allow", None))
    assert_rows(queries.url_verdicts(spark, data_dir), *expected)


def test_quality_scores_on_held_out_labels(spark, data_dir, texts):
    actual = collect_by_id(
        queries.quality_scores(spark, data_dir), "held_out", "score", "predicted"
    )
    assert actual.keys() == texts.keys()
    for doc_id, (held_out, score, predicted) in actual.items():
        assert held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    holdout = [
        row
        for row in read_exported_rows(data_dir, "labels")
        if actual[row["doc_id"]][0]
    ]
    for quality in (0, 1):
        correct = [
            actual[row["doc_id"]][2] == quality
            for row in holdout
            if row["quality"] == quality
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0


def test_held_out_labels_have_no_effect_on_scores(spark, small_export, tmp_path):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped = F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    labels_df = spark.read.parquet(f"{small_export}/labels.parquet").withColumn(
        "quality", flipped
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_export}/documents.parquet")
    scores = [
        collect_by_id(queries.quality_scores(spark, str(path)), "score")
        for path in (small_export, tmp_path)
    ]
    assert scores[0] == scores[1]


def test_archived_pages(spark, data_dir):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        read_exported_rows(data_dir, "pages"), key=lambda page: page["page_id"]
    ):
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        payload_digest = b32encode(sha1(payload).digest()).decode()
        expected.append(
            (page_id, len(payload), payload_digest, *type_and_ref, page["url"])
        )
    assert_rows(queries.archived_pages(spark, data_dir), *expected)


def test_benchmark_overlap(spark, data_dir, texts):
    items = [
        (row["item_id"], row["text"])
        for row in read_exported_rows(data_dir, "benchmark")
    ]
    expected = brute_force.measure_contamination(texts, items).items()
    assert_rows(
        queries.benchmark_overlap(spark, data_dir),
        *(
            (
                doc_id,
                total,
                matched,
                len(item_ids),
                digest(",".join(item_ids)),
                matched > 0,
            )
            for doc_id, (total, matched, item_ids) in expected
        ),
    )


def test_license_notices(spark, data_dir, texts):
    phrases = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    assert collect_by_id(queries.license_notices(spark, data_dir), "licenses") == {
        doc_id: ",".join(
            name for name, phrase in phrases.items() if phrase in (text or "")
        )
        or None
        for doc_id, text in texts.items()
    }


def test_near_duplicate_groups(spark, data_dir, texts):
    expected = brute_force.near_duplicates(texts, 3, 85).items()
    assert_rows(
        queries.near_duplicate_groups(spark, data_dir),
        *((doc_id, *rest) for doc_id, rest in expected),
    )


@pytest.mark.parametrize("query", list(filter(sql_for, QUERIES)))
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(spark, query, data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_export, query):
    assert query(spark, empty_export).collect() == []


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every intermediate result written during a test."""
    plans, original_write = [], runtime.written

    def capture_plan_and_write(df, folder):
        df.collect()
        plans.append(get_physical_plan(df))
        return original_write(df, folder)

    monkeypatch.setattr(runtime, "written", capture_plan_and_write)
    return plans


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.benchmark_overlap])
def test_query_runs_entirely_in_jvm(spark, small_export, written_plans, query):
    plans = get_physical_plan(query(spark, small_export)) + "".join(written_plans)
    assert written_plans and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian", plans
    )


def test_ngram_explode_and_join_share_codegen_stage(spark, small_export, written_plans):
    queries.benchmark_overlap(spark, small_export)
    (join_plan,) = [plan for plan in written_plans if "BroadcastHashJoin" in plan]
    assert re.search(
        r"(?s)\*\((\d+)\) BroadcastHashJoin.*\*\(\1\) Generate explode\(sequence",
        join_plan,
    )
