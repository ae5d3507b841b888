"""Detect tumbles and collisions as attitude and acceleration outliers within each flight state."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwake.functions.readings import finite
from rotorwake.operators.samples import deduplicate_samples
from rotorwake.operators.skew import join_lookup
from rotorwake.schemas import ACCELERATION_COLUMNS

MIN_SAMPLES = 30
RIDGE = 0.01  # added to each variance so that noise on a near-constant sensor does not inflate the score

_READINGS = ("angle_roll_deg", "angle_pitch_deg", *ACCELERATION_COLUMNS)
_N_FEATURES = len(_READINGS)
_UPPER_TRIANGLE = list(combinations_with_replacement(range(_N_FEATURES), 2))


def _compute_mahalanobis_weights(covariances: pd.Series) -> pd.Series:
    """Convert each covariance matrix's upper triangle to the coefficients of the Mahalanobis quadratic form."""
    upper_indices = np.triu_indices(_N_FEATURES)

    def compute_weights(upper_triangle: np.ndarray) -> np.ndarray:
        matrix = np.zeros((_N_FEATURES, _N_FEATURES))
        matrix[upper_indices] = matrix[upper_indices[::-1]] = np.nan_to_num(
            upper_triangle, posinf=0.0, neginf=0.0
        )
        inverse = np.linalg.pinv(matrix + RIDGE * np.eye(_N_FEATURES), hermitian=True)
        return (inverse * (2 - np.eye(_N_FEATURES)))[upper_indices]

    return covariances.map(compute_weights)


def anomaly_scores(archive: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Score each complete sample by its squared Mahalanobis distance from the mean of its state.

    No model is fitted for states with fewer than `MIN_SAMPLES` samples, so their scores are null.
    """
    complete_df = archive.withColumns(
        {name: finite(name) for name in _READINGS}
    ).dropna(subset=["state", *_READINGS])
    samples = deduplicate_samples(complete_df, "state", *_READINGS)
    state_models_df = (
        samples.groupBy("state")
        .agg(
            F.count("*").alias("samples"),
            F.array(*map(F.avg, _READINGS)).alias("means"),
            F.array(
                *(F.covar_samp(_READINGS[i], _READINGS[j]) for i, j in _UPPER_TRIANGLE)
            ).alias("covariances"),
        )
        .where(F.col("samples") >= MIN_SAMPLES)
        .select(
            "state",
            "means",
            F.pandas_udf(_compute_mahalanobis_weights, "array<double>")(
                "covariances"
            ).alias("weights"),
        )
    )
    deviations = [f"({name} - means[{index}])" for index, name in enumerate(_READINGS)]
    score_sql = " + ".join(
        f"weights[{index}] * {deviations[i]} * {deviations[j]}"
        for index, (i, j) in enumerate(_UPPER_TRIANGLE)
    )
    return (
        join_lookup(samples, state_models_df, ["state"], "left")
        .selectExpr("flight_id", "elapsed_s", "state", f"{score_sql} AS score")
        .withColumn("is_anomaly", F.coalesce(F.col("score") > threshold, F.lit(False)))
    )
