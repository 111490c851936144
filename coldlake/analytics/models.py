"""Predict transit days and late delivery risk using models trained on delivered shipments.

Both models train on shipments dated before a cutoff and score those on or after it, using only
features available when the shipping label is created. They are linear, so training aggregates
over partitions and scoring needs no shuffle.
"""

from collections.abc import Callable
from datetime import date

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.runtime import materialize

# Regularization strength, as a pseudo-count of zero-effect shipments per coefficient. A warehouse
# with few deliveries stays near the average, and shrinkage weakens as the data grows.
PRIOR_SHIPMENTS = 50

_ID_COLUMNS = (
    "carrier_code_id",
    "carrier_service_code_id",
    "warehouse_id",
    "line_haul_id",
)


def predict_transit_days(shipments: DataFrame, cutoff: date) -> DataFrame:
    """Predict transit days as the carrier's estimate plus a learned delay, floored at zero."""

    def build_estimator(count: int, stddev: float) -> Estimator:
        # Spark divides a linear regression's penalty by the label's standard deviation.
        return LinearRegression(
            regParam=PRIOR_SHIPMENTS * stddev / count, standardization=False
        )

    delay = F.col("observed_tnt").cast("double") - F.col("estimated_tnt")
    predicted_days = F.greatest(
        F.col("estimated_tnt") + F.col("prediction"), F.lit(0.0)
    )
    return _fit_and_predict(shipments, cutoff, delay, build_estimator).select(
        "shipment_id",
        "estimated_tnt",
        "observed_tnt",
        predicted_days.alias("predicted_days"),
    )


def predict_late_delivery(shipments: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that each new shipment takes more days than estimated."""

    def build_estimator(count: int, stddev: float) -> Estimator:
        penalty = PRIOR_SHIPMENTS * stddev**2 / count
        return LogisticRegression(regParam=penalty, standardization=False)

    was_late = F.col("observed_tnt") > F.col("estimated_tnt")
    return _fit_and_predict(
        shipments, cutoff, was_late.cast("double"), build_estimator
    ).select(
        "shipment_id",
        was_late.alias("was_late"),
        F.col("prediction").alias("late_probability"),
    )


def _fit_and_predict(
    shipments: DataFrame,
    cutoff: date,
    label: Column,
    build_estimator: Callable[[int, float], Estimator],
) -> DataFrame:
    """Train on shipments before the cutoff and return those on or after it with a ``prediction``.

    ``build_estimator`` receives the training row count and the label's standard deviation.
    If the label has no variance, training is skipped and the label's mean is predicted.
    """
    categorical, numeric = _feature_columns()
    features = shipments.filter("estimated_tnt IS NOT NULL").select(
        F.col("id").alias("shipment_id"),
        "estimated_ship_date",
        "estimated_tnt",
        "observed_tnt",
        *[
            F.nvl(value.cast("string"), F.lit("none")).alias(n)
            for n, value in categorical.items()
        ],
        *[
            F.zeroifnull(value.cast("double")).alias(name)
            for name, value in numeric.items()
        ],
    )
    before_cutoff = F.col("estimated_ship_date") < cutoff
    # Training makes many passes over the data; materialize it so the wide table is read only once.
    train_df = materialize(
        features.filter(before_cutoff & F.isnotnull("observed_tnt")).withColumn(
            "label", label
        )
    )
    count, mean, stddev = train_df.agg(
        F.count("*"), F.avg("label"), F.stddev_pop("label")
    ).first()
    scoring_df = features.filter(~before_cutoff)
    if not stddev:
        return scoring_df.withColumn("prediction", F.lit(mean or 0.0))
    stages = [
        *_build_encoders(list(categorical), list(numeric)),
        build_estimator(count, stddev),
    ]
    predictions = Pipeline(stages=stages).fit(train_df).transform(scoring_df)
    if "probability" in predictions.columns:
        return predictions.withColumn("prediction", vector_to_array("probability")[1])
    return predictions


def _feature_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    categorical = {name: F.col(name) for name in _ID_COLUMNS}
    categorical["weekday"] = F.weekday("estimated_ship_date")
    numeric = {
        "days": F.col("estimated_tnt"),
        "weather": F.col("weather_impact"),
        "no_forecast": F.isnull("weather_impact"),
        "log_weight": F.log1p("weight"),
    }
    return categorical, numeric


def _build_encoders(categorical_cols: list[str], numeric_cols: list[str]) -> list:
    """Build the one-hot encoding and assembly stages. Ids unseen in training encode as all zeros."""
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("number", "flags")
    )
    return [
        StringIndexer(
            inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"),
    ]
