import numpy as np
import pytest

from coldlake.llm.quality_features import FEATURES, with_features
from coldlake.llm.quality_ranker import fit_ranker, fit_weights, sample_preference_pairs
from coldlake.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_sentence,
    words,
)
from tests.support import create_df


def create_labels_df(spark, *rows):
    return create_df(spark, "doc_id long, quality int", *rows)


@pytest.fixture(scope="module")
def featured(spark):
    """Return 100 synthetic documents with features. Every fourth document is low quality."""
    texts = [
        (
            generate_sentence(30 + doc_id, doc_id)
            if doc_id % 4
            else (" | ", "!! ", "$$$ ")[doc_id % 3].join(words(30 + doc_id, doc_id))
        )
        for doc_id in range(100)
    ]
    return materialize(with_features(create_documents_df(spark, texts)))


def test_ranker_generalizes_to_unlabeled_documents(spark, featured):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100) if doc_id % 5]
    edge_case_labels = [(None, 1), (5, None), (10, 7), (1000, 0), labels[0]]
    scored_df = fit_ranker(
        featured, create_labels_df(spark, *labels, *edge_case_labels)
    ).score(featured, pass_score=0.3)
    assert collect_by_id(scored_df, "predicted") == {
        doc_id: int(doc_id % 4 > 0) for doc_id in range(100)
    }


def test_drops_configured_fraction_of_corpus(spark, featured):
    ranker = fit_ranker(
        featured,
        create_labels_df(spark, (0, 0), (1, 1), (4, 0), (8, 0)),
        drop_share=0.1,
    )
    assert 8 <= ranker.score(featured).filter("predicted = 0").count() <= 10


def test_recovers_true_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(1)
    features = rng.random((400, len(FEATURES)))
    true_weights = np.linspace(-2, 2, len(FEATURES))
    pairs = rng.integers(400, size=(20_000, 2))
    margins = (features[pairs[:, 0]] - features[pairs[:, 1]]) @ true_weights
    pairs = np.where(
        (rng.logistic(size=len(pairs)) < margins)[:, None], pairs, pairs[:, ::-1]
    )
    fitted_weights = fit_weights(
        create_df(
            spark, "doc_id long, features array<double>", *enumerate(features.tolist())
        ),
        create_df(spark, "winner long, loser long", *pairs.tolist()),
    )
    assert np.abs(fitted_weights - true_weights).max() < 0.2


def test_preference_pairs_scale_with_label_count_and_prefer_positives(spark):
    pairs = sample_preference_pairs(
        create_labels_df(spark, *((doc_id, doc_id % 2) for doc_id in range(1000)))
    ).collect()
    assert 2000 < len(pairs) <= 3000
    assert {(winner % 2, loser % 2) for winner, loser in pairs} == {(1, 0)}


@pytest.mark.parametrize(
    ("known", "predicted"),
    [([], 1), ([(1, 1)], 1), ([(1, 0)], 0), ([(1, 0), (1, 1)], 0)],
)
def test_all_scores_are_equal_without_preference_pairs(
    spark, featured, known, predicted
):
    scored_df = fit_ranker(featured, create_labels_df(spark, *known)).score(featured)
    assert [
        row.predicted
        for row in scored_df.select("score", "predicted").distinct().collect()
    ] == [predicted]


def test_features_are_bounded(spark):
    features_by_id = collect_by_id(
        with_features(create_documents_df(spark, EDGE_CASE_TEXTS)), "features"
    )
    assert (
        features_by_id[0]
        == features_by_id[1]
        == features_by_id[2]
        == [0] * len(FEATURES)
    )
    assert all(
        0 <= value <= 1 for features in features_by_id.values() for value in features
    )
