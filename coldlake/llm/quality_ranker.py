"""Learn a quality score from pairwise document preferences with a Bradley-Terry model.

A document's *linear score* is a weighted sum of its features, and it is preferred to another with
probability ``sigmoid(score - other_score)``. Fitting the weights is therefore a logistic regression
on feature differences. Preferences do not determine an intercept, so the decision threshold is
chosen afterwards, as a quantile of the linear scores over the whole corpus.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.llm.quality_features import FEATURES
from coldlake.operators.joins import lookup_join
from coldlake.runtime import materialize, scratch_scope

# Quantiles come from an exact histogram of linear scores with this bin width. Features are bounded
# and weights regularised, so there are at most a few thousand bins regardless of corpus size.
_BIN_WIDTH = 1 / 64


@dataclass(frozen=True)
class Ranker:
    """A linear model with one weight per entry in ``FEATURES`` and a minimum passing linear score."""

    weights: Sequence[float]
    cutoff: float

    def score(self, features_df: DataFrame, pass_score: float = 0.5) -> DataFrame:
        """Add ``score`` (0 to 1, equal to ``pass_score`` at the cutoff) and ``predicted`` (0 or 1).

        Only ``features`` is read, so identical texts get the same score. The added columns
        overwrite existing columns of the same name.
        """
        margin = (
            _linear_score(self.weights)
            - self.cutoff
            + math.log(pass_score / (1 - pass_score))
        )
        scored = features_df.withColumn("score", 1 / (1 + F.exp(-margin)))
        return scored.withColumn(
            "predicted", (F.col("score") >= pass_score).cast("int")
        )


def fit_ranker(
    features_df: DataFrame, labels: DataFrame, drop_share: float | None = None
) -> Ranker:
    """Fit a ranker on documents (``doc_id``, ``features``) and labels (``doc_id``, ``quality``).

    The cutoff is the ``drop_share`` quantile of all documents' linear scores; tied documents fall
    on the same side. By default it is the quantile that maximizes accuracy on the labels.

    Labels that are null, are not 0 or 1, or have no matching document are ignored. Duplicate labels
    count once, and conflicting labels resolve to 0. Unless both classes are present there are no
    preference pairs, so all documents tie; they then fail only if the existing labels are all 0.
    """
    with scratch_scope(features_df.sparkSession):
        valid_labels = materialize(
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("quality"))
            .join(features_df.select("doc_id"), "doc_id", "left_semi")
        )
        weights = fit_weights(features_df, sample_preference_pairs(valid_labels))
        return Ranker(
            weights, _compute_cutoff(features_df, valid_labels, weights, drop_share)
        )


def sample_preference_pairs(labels: DataFrame, n_draws: int = 3) -> DataFrame:
    """Sample (``winner``, ``loser``) ids, pairing each document with a few of the opposite label.

    Each draw hashes the documents into buckets and pairs each with one opposite-label document from
    its bucket. The number of pairs is linear in the number of labels, and sampling is deterministic.
    """
    class_sizes = [size for _, size in labels.groupBy("quality").count().collect()]
    n_buckets = max(1, min(class_sizes, default=0) // 2)
    bucket = F.pmod(F.xxhash64("doc_id", "draw"), F.lit(n_buckets)) * n_draws + F.col(
        "draw"
    )
    # Each bucket has an even join key for label 0 and an odd one for label 1.
    bucketed = labels.select(
        "doc_id",
        "quality",
        F.explode(F.sequence(F.lit(1), F.lit(n_draws))).alias("draw"),
    ).withColumn("seat", 2 * bucket + F.col("quality").cast("int"))
    opposite_samples = materialize(
        bucketed.groupBy(F.col("seat").bitwiseXOR(1).alias("seat")).agg(
            F.min_by("doc_id", F.xxhash64("draw", "doc_id")).alias("opponent")
        )
    )
    return lookup_join(bucketed, opposite_samples, ["seat"], "inner").selectExpr(
        "if(quality = 1, doc_id, opponent) AS winner",
        "if(quality = 1, opponent, doc_id) AS loser",
    )


def fit_weights(
    features_df: DataFrame, pairs: DataFrame, reg_param: float = 1e-3
) -> list[float]:
    """Fit the weights that minimize logistic loss over all (``winner``, ``loser``) pairs.

    Pairs that reference an unknown document are ignored. If no pairs remain, all weights are 0.
    """
    for side in ("winner", "loser"):
        side_features = features_df.selectExpr(
            f"doc_id AS {side}", f"features AS of_{side}"
        )
        pairs = materialize(lookup_join(pairs, side_features, [side], "inner"))
    if pairs.isEmpty():
        return [0.0] * len(FEATURES)
    # Emit each pair in both orders, which leaves the loss unchanged and gives the solver two classes.
    sign = 2 * F.col("label") - 1
    feature_diff = F.zip_with(
        "of_winner", "of_loser", lambda winner, loser: sign * (winner - loser)
    )
    train_df = pairs.withColumn("label", F.explode(F.lit([0.0, 1.0]))).select(
        "label", array_to_vector(feature_diff).alias("features")
    )
    model = LogisticRegression(fitIntercept=False, regParam=reg_param).fit(train_df)
    return model.coefficients.toArray().round(4).tolist()


def _linear_score(weights: Sequence[float]) -> Column:
    return sum(F.col("features")[i] * weight for i, weight in enumerate(weights))


def _compute_cutoff(
    features_df: DataFrame,
    labels: DataFrame,
    weights: Sequence[float],
    drop_share: float | None,
) -> float:
    histogram = (
        features_df.select(
            "doc_id", F.round(_linear_score(weights) / _BIN_WIDTH).alias("step")
        )
        .join(labels, "doc_id", "left")
        .groupBy("step")
        .agg(F.count("*"), F.expr("count_if(quality = 0) - count_if(quality = 1)"))
        .collect()
    )
    if not histogram:
        return 0.0
    bins, counts, gains = np.array(sorted(histogram)).T
    if drop_share is None:
        cumulative_gains = np.append(0, gains.cumsum())
        best_splits = np.flatnonzero(cumulative_gains == cumulative_gains.max())
        # Break ties by the widest gap between adjacent scores, which gives the largest margin.
        split_index = best_splits[
            np.diff(bins, prepend=bins[0] - 1, append=bins[-1])[best_splits].argmax()
        ]
    else:
        split_index = counts.cumsum().searchsorted(drop_share * counts.sum(), "right")
    bounds = [bins[0] - 1, *bins, bins[-1] + 1]
    return float(bounds[split_index] + bounds[split_index + 1]) / 2 * _BIN_WIDTH
