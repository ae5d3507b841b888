"""Regression models that impute missing heights and forecast the battery level 30 seconds ahead."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from rotorwake.functions.readings import (
    finite,
    positive_or_null,
    fast_round,
    valid_distance_or_null,
)
from rotorwake.models.fitting import clamp, fit_and_predict
from rotorwake.operators.surroundings import (
    drop_margin,
    first_between,
    shift_within,
    samples_with_margin,
)
from rotorwake.schemas import FLYING, READY

FORECAST_MS = 30_000
FORECAST_SLACK_MS = 1_000

_DECIMALS = 3  # the last digits of a fit depend on task completion order
_MAX_HEIGHT_CM = (
    1_000.0  # the range sensor's limit; a higher position is a sensor error
)
_NEIGHBOUR_MS = 1_000
_HISTORY_MS = 60_000
_LOOKBACK_SAMPLES = (112, 64, 32, 16)  # in samples


def _build_ridge_regression() -> LinearRegression:
    """Build a single-pass regression. A small L2 penalty keeps it solvable with constant or duplicate features."""
    return LinearRegression(solver="normal", regParam=1e-6)


def learn_missing_height(archive: DataFrame) -> DataFrame:
    """Predict height from vertical position for every sample that has one, alongside the known height."""
    samples = samples_with_margin(
        archive.filter(finite("rel_z").isNotNull()),
        _NEIGHBOUR_MS,
        label=valid_distance_or_null("height_cm"),
        z=clamp(F.col("rel_z"), -_MAX_HEIGHT_CM, _MAX_HEIGHT_CM),
        grounded=F.col("state").eqNullSafe(READY).cast("double"),
    )
    # Include the previous and next positions to smooth out single-sample noise.
    adjacent_z = (
        F.coalesce(shift_within(samples, "z", offset, _NEIGHBOUR_MS), "z")
        for offset in (-1, 1)
    )
    features_df = samples.rows.withColumn(
        "inputs", F.array("z", *adjacent_z, "grounded")
    ).drop("z", "grounded")
    return fit_and_predict(drop_margin(features_df), _build_ridge_regression()).select(
        "flight_id",
        "elapsed_s",
        "held_out",
        F.col("label").alias("known_height_cm"),
        fast_round(F.col("prediction"), _DECIMALS).alias("predicted_height_cm"),
    )


def _select_longest_lookback(window: WindowSpec) -> Column:
    """Return the longest available lookback in `_LOOKBACK_SAMPLES` as a struct of `samples` and extrapolated `loss`.

    The result is null if none is available. Lookbacks where the level rose (a battery swap) are skipped.
    """
    candidates = []
    for num_samples in _LOOKBACK_SAMPLES:
        observed_loss = F.lag("battery_percent", num_samples).over(window) - F.col(
            "battery_percent"
        )
        lookback_ms = F.col("ms") - F.lag("ms", num_samples).over(window)
        projected_loss = F.least(
            observed_loss * FORECAST_MS / lookback_ms, F.lit(100.0)
        )
        lookback = F.struct(
            F.lit(num_samples).alias("samples"), projected_loss.alias("loss")
        )
        candidates.append(
            F.when((lookback_ms <= _HISTORY_MS) & (observed_loss >= 0), lookback)
        )
    return F.coalesce(*candidates)


def learn_battery_forecast(archive: DataFrame) -> DataFrame:
    """Forecast the battery level 30 s ahead for every flying sample, alongside the actual level where known.

    The model predicts the loss of charge from the recent drain rate. Each lookback length has its own
    intercept and slope features, so the model learns how much weight to give a short history.
    """
    airborne_df = archive.filter(
        (F.col("state") == FLYING) & positive_or_null("battery_percent").isNotNull()
    )
    samples = samples_with_margin(
        airborne_df,
        max(FORECAST_MS + FORECAST_SLACK_MS, _HISTORY_MS),
        "battery_percent",
    )
    current_battery = F.col("battery_percent")
    feature_exprs = (
        f"if(recent.samples = {length}, {term}, 0D)"
        for length in _LOOKBACK_SAMPLES
        for term in ("1D", "recent.loss")
    )
    features_df = (
        first_between(
            samples,
            "battery_percent",
            FORECAST_MS,
            FORECAST_MS + FORECAST_SLACK_MS,
            "later",
        )
        .withColumn("recent", _select_longest_lookback(samples.in_block))
        .withColumn(
            "battery_later", F.when(F.col("later") <= current_battery, F.col("later"))
        )
        .withColumn(
            "label", clamp(current_battery - F.col("battery_later"), 0.0, 100.0)
        )
        .withColumn("inputs", F.array(*map(F.expr, feature_exprs)))
        .drop("later", "recent")
    )
    return fit_and_predict(drop_margin(features_df), _build_ridge_regression()).select(
        "flight_id",
        "elapsed_s",
        "held_out",
        "battery_percent",
        "battery_later",
        fast_round(
            clamp(current_battery - F.col("prediction"), 0.0, 100.0), _DECIMALS
        ).alias("predicted_battery"),
    )
