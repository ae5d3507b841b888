"""Shared model helpers: holdout split, feature vectors, training and standardisation."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.storage import materialise_with_metrics

# Flights whose id ends in one of these are excluded from training and reserved for evaluation.
HELD_OUT_SUFFIXES = ("0", "5")


def is_held_out() -> Column:
    """Return whether the row's flight is in the holdout set."""
    return F.right("flight_id", F.lit(1)).isin(*HELD_OUT_SUFFIXES)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def fit_and_predict(samples: DataFrame, estimator: Estimator) -> DataFrame:
    """Fit `estimator` to predict `label` from the `inputs` array, and add `held_out` and `prediction` to every sample.

    The prediction is null if there are no training rows. Partitioning and row order are preserved,
    so a seeded estimator sees the same training rows regardless of the holdout data.
    """
    is_training_row = F.expr("NOT held_out AND label IS NOT NULL")
    samples, metrics = materialise_with_metrics(
        samples.withColumn("held_out", is_held_out()), n=F.count_if(is_training_row)
    )
    if not metrics["n"]:
        return samples.withColumn("prediction", F.lit(None).cast("double"))
    vectors_df = samples.withColumn("features", array_to_vector("inputs"))
    return estimator.fit(
        vectors_df.filter(is_training_row).select("features", "label")
    ).transform(vectors_df)


def standardise(rows: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return a z-score expression for each column, using its mean and population standard deviation over `rows`.

    A column that is constant, or whose standard deviation overflows, is uninformative and maps to 0.
    """
    stats = rows.agg(
        *(
            F.expr(
                f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
            )
            for name in columns
        )
    ).first()
    return [
        (
            (F.col(name) - mean) / stddev
            if has_variance and 0 < stddev < math.inf
            else F.lit(0.0)
        )
        for name, (mean, stddev, has_variance) in zip(columns, stats)
    ]
