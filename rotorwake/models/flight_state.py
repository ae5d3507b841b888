"""Predict the flight state from sensor readings, for logs and samples where it is missing."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.functions.readings import (
    finite,
    positive_or_null,
    valid_distance_or_null,
)
from rotorwake.models.fitting import clamp, fit_and_predict
from rotorwake.operators.surroundings import (
    drop_margin,
    shift_within,
    samples_with_margin,
)
from rotorwake.operators.timeline import Timeline
from rotorwake.schemas import FLIGHT_STATES, SENTINELS

_MAX_NEIGHBOUR_GAP_MS = 5_000
# Decision trees do not accept nulls, so fill them with a value below the valid range that a split can isolate.
_MISSING_FILL_VALUE = -1e6
_FEATURE_LIMIT = 1e5


def _build_features(samples: Timeline) -> list[Column]:
    def compute_delta(name: str, offset: int) -> Column:
        return shift_within(samples, name, offset, _MAX_NEIGHBOUR_GAP_MS) - F.col(name)

    return [
        *map(F.col, ("elapsed_s", "height", "lift", "speed", "tilt")),
        *(
            shift_within(samples, "lift", offset, _MAX_NEIGHBOUR_GAP_MS)
            for offset in (-1, 1)
        ),
        *(compute_delta("height", offset) for offset in (-5, -2, -1, 1, 2, 5)),
        # The battery level drops as soon as the motors start and recovers when they stop.
        *(compute_delta("battery", offset) for offset in (-5, 5)),
    ]


def learn_flight_state(archive: DataFrame, max_depth: int = 8) -> DataFrame:
    """Train a decision tree and return every sample with its `known_state`, if any, and `predicted_state`.

    Features are the sample's readings and their changes over the surrounding seconds. State is never a feature.
    """
    below_range_height = F.when(F.col("height_cm") == SENTINELS[0], 0.0)
    readings = {
        "height": F.coalesce(
            valid_distance_or_null("height_cm"),
            valid_distance_or_null("bottom_range_cm"),
            below_range_height,
            finite("rel_z"),
        ),
        "lift": finite("accel_z"),
        "speed": finite("speed_cms"),
        "tilt": finite("abs(angle_roll_deg) + abs(angle_pitch_deg)"),
        "battery": positive_or_null("battery_percent"),
    }
    samples = samples_with_margin(
        archive,
        _MAX_NEIGHBOUR_GAP_MS,
        known_state=F.when(F.col("state").isin(*FLIGHT_STATES), F.col("state")),
        **{
            name: clamp(reading, -_FEATURE_LIMIT, _FEATURE_LIMIT)
            for name, reading in readings.items()
        },
    )
    states = F.lit(list(FLIGHT_STATES))
    features_df = samples.rows.select(
        "flight_id",
        "in_margin",
        "elapsed_s",
        "known_state",
        (F.array_position(states, F.col("known_state")) - 1.0).alias("label"),
        F.array(
            *(
                F.coalesce(feature, F.lit(_MISSING_FILL_VALUE))
                for feature in _build_features(samples)
            )
        ).alias("inputs"),
    )
    predictions_df = fit_and_predict(
        drop_margin(features_df),
        DecisionTreeClassifier(maxDepth=max_depth, maxBins=64, seed=1),
    )
    return predictions_df.select(
        "flight_id",
        "elapsed_s",
        "held_out",
        "known_state",
        F.get(states, F.col("prediction").cast("int")).alias("predicted_state"),
    )
